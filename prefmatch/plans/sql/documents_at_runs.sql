-- Each user's document at the time of each run.
-- uses: week_of_runs
SELECT run_no, document_id, data
FROM (
    SELECT document_id, data, change_type, change_id, make_timestamp(epoch_us(changed_at)) AS since FROM profile_changes
    UNION ALL
    SELECT document_id, data, 'create', NULL, NULL FROM users_raw
), week_of_runs
WHERE since IS NULL OR since <= run_time
QUALIFY row_number() OVER (PARTITION BY run_no, document_id ORDER BY since DESC NULLS LAST, change_id DESC) = 1
    AND change_type <> 'delete'
