-- uses: utc_history, utc_stored_matches
SELECT user_id, job_id, 'new' AS status, job_title AS title, job_url AS url, last_sent AS matched_timestamp, note
FROM (SELECT user_id, job_id, max(sent_timestamp) AS last_sent
      FROM utc_history WHERE sent_timestamp <= TIMESTAMP '2024-02-01 12:00:00' GROUP BY ALL)
LEFT JOIN utc_stored_matches AS stored USING (user_id, job_id)
JOIN jobs_clean USING (job_id)
WHERE (stored.matched_timestamp >= last_sent) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY user_id, job_id ORDER BY job_title DESC NULLS LAST, job_url DESC NULLS LAST) = 1
