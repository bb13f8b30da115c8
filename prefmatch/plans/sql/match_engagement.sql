-- uses: user_preferences
SELECT users.status AS user_status, coalesce(times, 0) AS sends, count(*) AS stored,
       count(*) FILTER (matched_jobs.status <> 'new') AS acted, acted / count(*) AS acted_share
FROM matched_jobs
LEFT JOIN (SELECT user_id, job_id, count(DISTINCT sent_timestamp) AS times FROM match_history GROUP BY ALL)
    USING (user_id, job_id)
LEFT JOIN user_preferences AS users USING (user_id)
WHERE matched_jobs.status IS NOT NULL
GROUP BY user_status, sends
