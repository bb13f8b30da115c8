-- uses: due_matches
SELECT job_id,
       count(DISTINCT user_id) FILTER (kind = 'student_position') AS students,
       count(DISTINCT user_id) FILTER (kind = 'no_experience_position') AS beginners,
       count(DISTINCT user_id) FILTER (kind = 'experience_position') AS experienced,
       count(DISTINCT user_id) FILTER (kind = 'due') AS due_users,
       count(DISTINCT user_id) FILTER (kind = 'told') AS notified_users
FROM (SELECT DISTINCT job_id FROM jobs_clean WHERE job_id IS NOT NULL)
LEFT JOIN (SELECT job_id, user_id, status AS kind FROM strict_matches
           UNION ALL SELECT job_id, user_id, 'due' FROM due_matches
           UNION ALL SELECT job_id, user_id, 'told' FROM utc_history WHERE sent_timestamp IS NOT NULL) USING (job_id)
GROUP BY job_id
