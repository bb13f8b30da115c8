-- uses: due_matches
SELECT * FROM utc_history
UNION ALL
SELECT user_id, job_id, TIMESTAMP '2024-02-01 12:00:00' FROM due_matches WHERE job_id IS NOT NULL
