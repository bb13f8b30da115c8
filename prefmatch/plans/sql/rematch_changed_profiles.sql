-- uses: matches_after_changes, strict_matches
SELECT * FROM (
    SELECT *, 'gained' AS effect
    FROM (SELECT user_id, job_id FROM matches_after_changes EXCEPT SELECT user_id, job_id FROM strict_matches)
    UNION ALL
    SELECT *, 'lost'
    FROM (SELECT user_id, job_id FROM strict_matches EXCEPT SELECT user_id, job_id FROM matches_after_changes)
)
WHERE job_id IS NOT NULL
