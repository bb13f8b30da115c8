-- uses: user_preferences
SELECT location, domain_id, count(DISTINCT user_id) AS users, count(DISTINCT job_id) AS jobs,
       users / nullif(jobs, 0) AS users_per_job
FROM (SELECT user_id, NULL AS job_id, locations, domains FROM user_preferences
      UNION ALL
      SELECT NULL, job_id, locations, domains FROM jobs_clean WHERE job_id IS NOT NULL),
     unnest(locations) AS places(location), unnest(domains) AS fields(domain_id)
WHERE location IS NOT NULL AND domain_id IS NOT NULL
GROUP BY location, domain_id
