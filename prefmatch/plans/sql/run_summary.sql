-- uses: due_matches
SELECT if(count(job_id) > 0, 'synced', 'empty') AS outcome,
       count(job_id) AS synced, count(*) - count(job_id) AS rejected
FROM due_matches
