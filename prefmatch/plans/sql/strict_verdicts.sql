-- Every user with every cleaned job, and the four strict verdicts.
-- uses: user_preferences
SELECT user_id, job_id, job_title, job_url, status,
       coalesce(CASE status
           WHEN 'student_position' THEN is_student_job AND list_contains(required_degrees, degree)
           WHEN 'no_experience_position' THEN list_contains(experience_levels, 0)
           WHEN 'experience_position' THEN list_bool_or(
               [years >= coalesce(min_experience, 0) AND years <= coalesce(max_experience, 100)
                FOR years IN experience_levels])
       END, false) AS experience_ok,
       coalesce(len(u.locations) > 0 AND (list_has_any(u.locations, j.locations)
                                          OR list_contains(list_concat(u.locations, j.locations), 'remote')), false)
           AS location_ok,
       coalesce(len(u.domains), 0) = 0 OR coalesce(list_has_any(u.domains, j.domains), false) AS domain_ok,
       CASE if(status <> 'experience_position', 'no_management', management_interest)
           WHEN 'no_management' THEN is_individual
           WHEN 'management_only' THEN list_has_any(management_level, leadership_levels) IS TRUE
           WHEN 'management_and_individual'
               THEN is_individual OR list_has_any(management_level, leadership_levels) IS TRUE
           ELSE true
       END AS leadership_ok,
       u.locations AS user_locations, j.locations AS job_locations, u.domains AS user_domains, j.domains AS job_domains
FROM user_preferences AS u, (SELECT *, coalesce(len(leadership_levels), 0) = 0 AS is_individual FROM jobs_clean) AS j
