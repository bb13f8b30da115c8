-- uses: lenient_verdicts
SELECT user_id, job_id, job_title, job_url FROM lenient_verdicts WHERE failed_rule IS NULL
