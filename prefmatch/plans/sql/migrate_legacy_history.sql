-- uses: utc_history
SELECT *, 'current' AS origin FROM utc_history
UNION ALL
SELECT *, 'legacy' FROM (
    SELECT user_id, job_id::VARCHAR, make_timestamp(epoch_us(sent_timestamp))
    FROM legacy_history
    WHERE job_id IS NOT NULL
    EXCEPT
    SELECT * FROM utc_history
)
