-- uses: due_pairs
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY sent.last_sent NULLS FIRST, job_id))::INTEGER AS slot,
       job_id, job_title, job_url, sent.last_sent, count(*) OVER (PARTITION BY user_id) AS due_jobs
FROM due_pairs LEFT JOIN last_sent AS sent USING (user_id, job_id)
QUALIFY slot <= 10
