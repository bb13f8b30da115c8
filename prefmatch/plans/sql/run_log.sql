-- uses: sends_in_order
SELECT sent_timestamp AS run_time, sum(log_rows)::BIGINT AS log_rows, count(*) AS pairs,
       count(DISTINCT user_id) AS users, count(DISTINCT job_id) AS jobs,
       count(*) FILTER (previous_sent IS NULL) AS first_time_pairs,
       lag(sent_timestamp) OVER (ORDER BY sent_timestamp) AS previous_run
FROM sends_in_order
GROUP BY sent_timestamp
