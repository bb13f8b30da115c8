-- The last change of each changed document.
SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
FROM profile_changes AS change
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY change.changed_at DESC, change_id DESC) = 1
