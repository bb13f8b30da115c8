-- uses: utc_stored_matches
SELECT user_id, count(*) AS stored, count(*) FILTER (status = 'new') AS unread,
       list(struct_pack(job_id, status, title, url, matched_timestamp, note)
            ORDER BY matched_timestamp DESC NULLS LAST, job_id) AS jobs
FROM utc_stored_matches
GROUP BY user_id
