-- uses: completed_profiles
SELECT user_id, status,
       CASE WHEN min_text || max_text IS NOT NULL THEN least(min_text::BIGINT, max_text::BIGINT) END
           AS min_experience,
       CASE WHEN min_text || max_text IS NOT NULL THEN greatest(min_text::BIGINT, max_text::BIGINT) END
           AS max_experience,
       CASE WHEN json_type(wish, '$.degree') NOT IN ('ARRAY', 'OBJECT')
            THEN trim(wish ->> '$.degree', '"') END AS degree,
       CASE WHEN json_type(wish, '$.managementInterest') NOT IN ('ARRAY', 'OBJECT')
            THEN trim(wish ->> '$.managementInterest', '"') END AS management_interest,
       management_level, domains, locations
FROM completed_profiles
WHERE verdict = 'ok'
