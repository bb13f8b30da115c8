-- uses: matches_with_history
SELECT * EXCLUDE (last_sent) FROM matches_with_history WHERE last_sent IS NULL
