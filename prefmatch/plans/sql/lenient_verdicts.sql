-- Every completed profile with every posting, the four lenient verdicts, and the first rule that fails.
-- uses: stated_preferences, normalize_jobs
SELECT user_id, job_id, job_title, job_url, status, full_name,
       u.domains AS user_domains, u.locations AS user_locations, j.domains AS job_domains, j.locations AS job_locations,
       coalesce(len(u.domains) * len(j.domains), 0) = 0 OR list_has_any(u.domains, j.domains) AS domain_ok,
       if(status = 'student_position', is_student_job, min_years <= max_exp AND max_years >= min_exp) IS TRUE
           AS experience_ok,
       coalesce(len(u.locations) * len(j.locations), 0) = 0 OR list_has_any(u.locations, j.locations)
           OR list_contains(list_concat(u.locations, j.locations), 'remote') AS location_ok,
       CASE WHEN coalesce(management_interest, '') IN ('', 'no_management') THEN is_individual
            WHEN management_interest = 'management_only'
                 THEN NOT is_individual AND list_contains(management_level, leadership_level) IS TRUE
            WHEN management_interest = 'management_and_individual'
                 THEN is_individual OR list_contains(management_level, leadership_level) IS TRUE
            ELSE true END AS leadership_ok,
       CASE WHEN NOT domain_ok THEN 'domain' WHEN NOT experience_ok THEN 'experience'
            WHEN NOT location_ok THEN 'location' WHEN NOT leadership_ok THEN 'leadership' END AS failed_rule
FROM stated_preferences AS u, (SELECT *, coalesce(leadership_level, '') = '' AS is_individual FROM normalize_jobs) AS j
