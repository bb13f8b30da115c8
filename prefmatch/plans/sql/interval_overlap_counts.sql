-- uses: stated_preferences, parse_experience
SELECT source_url AS job_id, min_exp, max_exp,
       (SELECT count(*) FROM stated_preferences
        WHERE status IS DISTINCT FROM 'student_position' AND min_years <= max_exp AND max_years >= min_exp) AS users
FROM jobs_raw
JOIN parse_experience AS reading ON jobs_raw.experience_level IS NOT DISTINCT FROM reading.experience_level
