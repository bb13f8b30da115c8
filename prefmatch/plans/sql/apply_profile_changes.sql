-- uses: deciding_changes
SELECT document_id, data, changed_at FROM deciding_changes WHERE change_type <> 'delete'
UNION ALL
SELECT document_id, data, NULL FROM users_raw ANTI JOIN deciding_changes USING (document_id)
