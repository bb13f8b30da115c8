-- uses: user_preferences, domain_taxonomy
SELECT * FROM (
    SELECT user_id, unnest([
        CASE WHEN coalesce(status, '') NOT IN ('student_position', 'no_experience_position', 'experience_position')
             THEN 'unknown_status' END,
        CASE WHEN status = 'student_position' AND degree IS NULL THEN 'no_degree' END,
        CASE WHEN status = 'experience_position' AND min_experience IS NULL THEN 'open_bounds' END,
        CASE WHEN try_cast(min_text AS BIGINT) > try_cast(max_text AS BIGINT) THEN 'swapped_bounds' END,
        CASE WHEN coalesce(len(locations), 0) = 0 THEN 'no_locations' END,
        CASE WHEN NOT list_has_all(known, domains) THEN 'unknown_domain' END,
        CASE WHEN status = 'experience_position' AND management_interest = 'management_only'
              AND coalesce(len(management_level), 0) = 0 THEN 'no_levels' END,
        CASE WHEN status = 'experience_position' AND coalesce(management_interest, '')
                  NOT IN ('no_management', 'management_only', 'management_and_individual') THEN 'unknown_interest' END
    ]) AS defect
    FROM user_preferences
    JOIN (SELECT user_id, min_text, max_text FROM completed_profiles) USING (user_id),
         (SELECT coalesce(list(domain_id), []) AS known FROM domain_taxonomy)
)
WHERE defect IS NOT NULL
