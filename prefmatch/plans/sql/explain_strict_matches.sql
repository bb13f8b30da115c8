-- uses: strict_verdicts
SELECT user_id, job_id, job_title, status, experience_ok, location_ok, domain_ok, leadership_ok
FROM strict_verdicts SEMI JOIN matched_jobs USING (user_id, job_id)
