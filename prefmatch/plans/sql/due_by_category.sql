-- uses: due_pairs, domain_taxonomy
SELECT CASE grouping(category, domain_id) WHEN 0 THEN 'domain' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
       category, domain_id,
       count(DISTINCT [user_id, job_id]) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT job_id) AS jobs
FROM (
    SELECT user_id, job_id, coalesce(category, '(none)') AS category, coalesce(domain_id, '(none)') AS domain_id
    FROM due_pairs
    LEFT JOIN (
        FROM (SELECT job_id, unnest(domains) AS domain_id FROM jobs_clean)
        JOIN (SELECT domain_id, arg_min(category, ordinal) AS category FROM domain_taxonomy GROUP BY ALL)
            USING (domain_id)
    ) USING (job_id)
)
GROUP BY ROLLUP (category, domain_id)
