-- uses: matches_with_history, cooldowns
WITH RECURSIVE runs(run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2024-02-01 12:00:00'), (2, TIMESTAMP '2024-02-01 18:00:00'),
           (3, TIMESTAMP '2024-02-05 12:00:00'), (4, TIMESTAMP '2024-02-16 12:00:00')
), after_run(run_no, status, was_sent, was_first, last_sent) AS (
    SELECT 0, status, false, false, last_sent FROM matches_with_history WHERE job_id IS NOT NULL
    UNION ALL
    SELECT runs.run_no, status, (run_time::DATE - earlier.last_sent::DATE <= cooldown_days) IS NOT TRUE AS is_due,
           earlier.last_sent IS NULL, if(is_due, run_time, earlier.last_sent)
    FROM after_run AS earlier JOIN runs ON runs.run_no = earlier.run_no + 1 JOIN cooldowns USING (status)
)
SELECT run_time, status, count(*) FILTER (was_sent) AS synced, count(*) FILTER (was_first) AS first_time
FROM (FROM runs, cooldowns) LEFT JOIN after_run USING (run_no, status)
GROUP BY ALL
