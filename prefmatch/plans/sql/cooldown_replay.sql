-- uses: sends_in_order, user_preferences, cooldowns
WITH RECURSIVE kept AS (
    SELECT user_id, job_id, sent_timestamp, 1 AS send_no FROM sends_in_order WHERE previous_sent IS NULL
    UNION ALL
    SELECT user_id, job_id, min(later.sent_timestamp), send_no + 1
    FROM kept
    JOIN user_preferences USING (user_id)
    JOIN cooldowns USING (status)
    JOIN sends_in_order AS later USING (user_id, job_id)
    WHERE later.sent_timestamp::DATE - kept.sent_timestamp::DATE > cooldown_days
    GROUP BY user_id, job_id, send_no
)
SELECT * FROM kept
