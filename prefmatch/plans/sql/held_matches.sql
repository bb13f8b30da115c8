-- uses: due_matches
SELECT DISTINCT user_id, job_id, status, last_sent, last_sent::DATE + cooldown_days + 1 AS due_on
FROM matches_with_history JOIN cooldowns USING (status) ANTI JOIN due_matches USING (user_id, job_id)
WHERE job_id IS NOT NULL
