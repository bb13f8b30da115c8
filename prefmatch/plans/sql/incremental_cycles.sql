-- uses: matches_at_runs, last_sent, cooldowns
WITH RECURSIVE after_run(run_no, run_time, user_id, job_id, status, history_added, previous_sent, was_sent) AS (
    SELECT DISTINCT 0, NULL::TIMESTAMP, user_id, job_id, NULL::VARCHAR, 0::BIGINT, sent.last_sent, false
    FROM matches_at_runs LEFT JOIN last_sent AS sent USING (user_id, job_id)
    UNION ALL
    SELECT runs.run_no, runs.run_time, earlier.user_id, earlier.job_id, found.status, listings,
           if(earlier.was_sent, earlier.run_time, earlier.previous_sent) AS latest,
           listings IS NOT NULL AND (runs.run_time::DATE - latest::DATE <= cooldown_days) IS NOT TRUE
    FROM after_run AS earlier
    JOIN week_of_runs AS runs ON runs.run_no = earlier.run_no + 1
    LEFT JOIN matches_at_runs AS found
        ON found.run_no = runs.run_no AND found.user_id = earlier.user_id AND found.job_id = earlier.job_id
    LEFT JOIN cooldowns ON cooldowns.status = found.status
)
SELECT run_time, user_id, job_id, status, previous_sent, history_added FROM after_run WHERE was_sent
