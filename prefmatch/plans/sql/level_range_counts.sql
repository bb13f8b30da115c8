-- uses: strict_survivors
SELECT user_id, coalesce(min_experience, 0) AS low_years, coalesce(max_experience, 100) AS high_years,
       after_experience AS job_rows
FROM user_preferences JOIN strict_survivors USING (user_id, status)
WHERE status = 'experience_position'
