-- The strictly matching pairs at the time of each run, and under how many titles and addresses each matches.
-- uses: documents_at_runs
WITH users_raw AS (SELECT {'run_no': run_no, 'id': document_id} AS document_id, data FROM documents_at_runs)
SELECT found.user_id['run_no'] AS run_no, found.user_id['id'] AS user_id, job_id, status,
       count(DISTINCT (job_title, job_url)) AS listings
FROM (
-- include: strict_matches
) AS found
WHERE job_id IS NOT NULL
GROUP BY ALL
