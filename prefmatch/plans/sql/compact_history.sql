-- uses: last_sent
SELECT user_id, job_id, sent.last_sent AS sent_timestamp, sent.last_sent::DATE AS sent_date
FROM last_sent AS sent
WHERE sent_date >= DATE '2024-01-18'
