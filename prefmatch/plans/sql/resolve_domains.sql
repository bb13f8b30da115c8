-- uses: folded_postings, domain_taxonomy
SELECT job_scope, postings,
       coalesce([ids[list_position(titles, scope)] FOR scope IN scopes IF list_contains(titles, scope)], []) AS domains
FROM (SELECT job_scope, scopes, count(*) AS postings FROM folded_postings GROUP BY ALL),
     (SELECT list(lower(title) ORDER BY ordinal) AS titles, list(domain_id ORDER BY ordinal) AS ids
      FROM domain_taxonomy)
