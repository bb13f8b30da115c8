-- uses: matches_with_history, cooldowns
SELECT tried.status, days::INTEGER AS cooldown_days, count(user_id) AS due_rows, count(DISTINCT user_id) AS users
FROM (SELECT status, unnest(range(31)) AS days FROM cooldowns) AS tried
LEFT JOIN matches_with_history AS found
    ON found.status = tried.status AND (DATE '2024-02-01' - last_sent::DATE <= days) IS NOT TRUE
GROUP BY ALL
