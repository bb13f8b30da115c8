-- uses: user_preferences
WITH served AS (
    SELECT * FROM (SELECT unnest(locations) AS location FROM jobs_clean UNION SELECT 'remote')
    WHERE location IS NOT NULL
), wanted AS (
    SELECT location, count(DISTINCT user_id) AS users,
           replace(lower(trim(regexp_replace(location, '[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]+', ' ', 'g'))), ' ', '_')
               AS slug
    FROM (SELECT user_id, unnest(locations) AS location FROM user_preferences)
    WHERE location NOT IN (SELECT location FROM served)
    GROUP BY location
)
SELECT wanted.location, users, served.location AS suggested FROM wanted LEFT JOIN served ON served.location = slug
