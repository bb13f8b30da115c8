-- uses: matches_with_history, cooldowns
SELECT user_id, job_id, job_title, job_url, status
FROM matches_with_history JOIN cooldowns USING (status)
WHERE (DATE '2024-02-01' - last_sent::DATE <= cooldown_days) IS NOT TRUE
