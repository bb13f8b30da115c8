-- uses: utc_history
SELECT user_id, job_id, max(sent_timestamp) AS last_sent, count(*) AS log_rows FROM utc_history GROUP BY ALL
