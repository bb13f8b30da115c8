-- uses: apply_profile_changes
SELECT user_id, if(user_id IN (SELECT document_id FROM profile_changes), 'deleted', 'unknown') AS reason,
       count(*) FILTER (place = 'store') AS stored_rows,
       count(*) FILTER (place = 'history') AS history_rows,
       count(*) FILTER (place = 'legacy') AS legacy_rows
FROM (
    SELECT user_id, 'store' AS place FROM matched_jobs
    UNION ALL
    SELECT user_id, 'history' FROM match_history
    UNION ALL
    SELECT user_id, 'legacy' FROM legacy_history
)
WHERE user_id NOT IN (SELECT document_id FROM apply_profile_changes)
GROUP BY user_id
