-- uses: sends_in_order, user_preferences, cooldowns
SELECT user_id, job_id, sent_timestamp, previous_sent,
       (sent_timestamp::DATE - previous_sent::DATE)::INTEGER AS gap_days, cooldown_days
FROM sends_in_order JOIN user_preferences USING (user_id) JOIN cooldowns USING (status)
WHERE gap_days <= cooldown_days
