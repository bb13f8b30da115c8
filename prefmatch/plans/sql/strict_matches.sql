-- uses: strict_verdicts
SELECT user_id, job_id, job_title, job_url, status
FROM strict_verdicts
WHERE location_ok AND domain_ok AND experience_ok AND leadership_ok
