-- uses: strict_matches, lenient_matches
SELECT user_id, job_url, min(rule_set) AS matched_by
FROM (SELECT user_id, job_url, 'strict' AS rule_set FROM strict_matches
      UNION
      SELECT user_id, job_url, 'lenient' FROM lenient_matches)
WHERE job_url <> '' AND job_url IN (SELECT job_url FROM jobs_clean INTERSECT SELECT url FROM jobs_raw)
GROUP BY ALL
HAVING count(*) = 1
