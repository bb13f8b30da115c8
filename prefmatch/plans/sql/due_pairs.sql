-- Each due pair that can be stored, with the greatest of its titles and that title's greatest address.
-- uses: due_matches
SELECT * FROM due_matches
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, job_id ORDER BY job_title DESC NULLS LAST, job_url DESC NULLS LAST) = 1
