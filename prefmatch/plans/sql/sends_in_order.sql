-- Each distinct send that has a time, with the time of the pair's send before it.
-- uses: utc_history
SELECT *, lag(sent_timestamp) OVER (PARTITION BY user_id, job_id ORDER BY sent_timestamp) AS previous_sent
FROM (SELECT *, count(*) AS log_rows FROM utc_history WHERE sent_timestamp IS NOT NULL GROUP BY ALL)
