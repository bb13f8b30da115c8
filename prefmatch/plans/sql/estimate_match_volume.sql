-- uses: strict_matches, cooldowns
SELECT status, coalesce(users, 0) AS users, coalesce(matches, 0) AS matches
FROM cooldowns
LEFT JOIN (SELECT status, count(*) AS users FROM user_preferences GROUP BY status) USING (status)
LEFT JOIN (SELECT status, count(*) AS matches FROM strict_matches GROUP BY status) USING (status)
