-- uses: strict_matches, utc_stored_matches
SELECT user_id, job_id,
       CASE WHEN user_id NOT IN (SELECT document_id FROM users_raw) THEN 'user_gone'
            WHEN user_id NOT IN (SELECT user_id FROM user_preferences) THEN 'user_inactive'
            WHEN job_id IN (SELECT job_id FROM jobs_clean) THEN 'rules'
            ELSE 'job_closed' END AS reason,
       status AS stored_status, matched_timestamp
FROM utc_stored_matches ANTI JOIN strict_matches USING (user_id, job_id)
