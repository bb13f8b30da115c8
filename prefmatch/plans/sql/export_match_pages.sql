-- uses: utc_stored_matches
SELECT user_id, (place + 99) // 100 AS page, count(*) AS stored, count(*) FILTER (status = 'new') AS unread,
       list(struct_pack(job_id, status, title, url, matched_timestamp, note) ORDER BY place) AS jobs
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY matched_timestamp DESC NULLS LAST, job_id) AS place
      FROM utc_stored_matches)
GROUP BY user_id, page
