-- uses: completed_profiles
SELECT user_id,
       CASE WHEN json_type(wish, '$.fullName') NOT IN ('ARRAY', 'OBJECT') THEN wish ->> '$.fullName' END AS full_name,
       status, years[1] AS min_years, years[2] AS max_years,
       CASE WHEN json_type(wish, '$.managementInterest') = 'VARCHAR'
              OR (interest <> 'false' AND try_cast(interest AS DOUBLE) IS DISTINCT FROM 0)
            THEN interest END AS management_interest,
       management_level, domains, locations
FROM (
    SELECT *, wish ->> '$.managementInterest' AS interest, list_transform(
        [json_extract(wish, '$.minExperience'), json_extract(wish, '$.maxExperience')],
        lambda bound: CASE
            WHEN json_type(bound) = 'NULL' OR (bound ->> '$') = '' THEN 0
            WHEN json_type(bound) = 'DOUBLE' OR regexp_full_match(bound ->> '$', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(bound ->> '$' AS DOUBLE) END
    ) AS years
    FROM completed_profiles
)
