-- uses: lenient_verdicts
SELECT stage, outcome, coalesce(found, 0) AS pairs, coalesce(found, 0) / sum(found) OVER () AS share
FROM (VALUES (1, 'domain'), (2, 'experience'), (3, 'location'), (4, 'leadership'), (5, 'matched'))
    AS stages(stage, outcome)
LEFT JOIN (SELECT coalesce(failed_rule, 'matched') AS outcome, count(*) AS found FROM lenient_verdicts GROUP BY ALL)
    USING (outcome)
