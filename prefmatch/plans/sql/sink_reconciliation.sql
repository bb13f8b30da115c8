-- uses: last_sent, utc_stored_matches
SELECT user_id, job_id,
       CASE WHEN stored.user_id IS NULL THEN 'not_stored'
            WHEN sent.user_id IS NULL THEN 'not_logged'
            WHEN matched_timestamp IS NULL OR sent.last_sent IS NULL THEN 'time_missing'
            WHEN matched_timestamp < sent.last_sent THEN 'store_behind'
            WHEN matched_timestamp > sent.last_sent THEN 'log_behind' END AS problem,
       matched_timestamp, sent.last_sent
FROM utc_stored_matches AS stored FULL JOIN last_sent AS sent USING (user_id, job_id)
WHERE problem IS NOT NULL
