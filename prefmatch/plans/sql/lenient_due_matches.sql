-- uses: lenient_matches, utc_history, cooldowns
SELECT DISTINCT user_id, job_id, job_title, job_url, status
FROM lenient_matches
JOIN stated_preferences USING (user_id)
LEFT JOIN cooldowns USING (status)
LEFT JOIN (
    SELECT user_id, job_url, max(sent_timestamp) AS last_sent
    FROM utc_history JOIN jobs_clean USING (job_id)
    WHERE job_url <> ''
    GROUP BY ALL
) USING (user_id, job_url)
WHERE last_sent IS NULL OR DATE '2024-02-01' - last_sent::DATE > cooldown_days
