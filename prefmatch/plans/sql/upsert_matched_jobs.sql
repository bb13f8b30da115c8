-- uses: due_pairs, utc_stored_matches
SELECT * FROM utc_stored_matches ANTI JOIN due_pairs USING (user_id, job_id)
UNION ALL
SELECT user_id, job_id, 'new', job_title, job_url, TIMESTAMP '2024-02-01 12:00:00', note
FROM due_pairs LEFT JOIN utc_stored_matches USING (user_id, job_id)
