-- uses: folded_postings, domain_taxonomy
WITH pieces AS (
    SELECT DISTINCT posting_no, scope, scope IN (SELECT lower(title) FROM domain_taxonomy) AS is_known
    FROM (SELECT posting_no, unnest(scopes) AS scope FROM folded_postings)
), dropped AS (
    SELECT scope, count(*) AS postings,
           count(*) FILTER (posting_no NOT IN (SELECT posting_no FROM pieces WHERE is_known)) AS unrestricted_postings
    FROM pieces
    WHERE NOT is_known AND scope <> ''
    GROUP BY scope
), distances AS (
    -- DuckDB counts edits in bytes, so each character is first replaced by its place in the title.
    SELECT scope, domain_id, ordinal, levenshtein(
        array_to_string([chr(1 + coalesce(list_position(letters, letter), 0))
                         FOR letter IN string_split(scope, '')], ''),
        array_to_string([chr(1 + list_position(letters, letter)) FOR letter IN letters IF letter <> ''], '')
    )::INTEGER AS distance
    FROM dropped, (SELECT *, string_split(lower(title), '') AS letters FROM domain_taxonomy)
)
SELECT dropped.*, domain_id AS suggested_id, distance
FROM dropped LEFT JOIN distances ON distances.scope = dropped.scope AND distance <= 3
QUALIFY row_number() OVER (PARTITION BY dropped.scope ORDER BY distance, ordinal) = 1
