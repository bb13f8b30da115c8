-- The strict matches once more, with the changed documents standing in for the snapshot.
-- uses: apply_profile_changes
WITH users_raw AS (SELECT document_id, data FROM apply_profile_changes)
SELECT * FROM (
-- include: strict_matches
)
