-- Every user document with its parsed form, its two bounds as text, and its verdict.
WITH parsed AS (
    -- DuckDB would accept trailing commas, NaN and Infinity, which JSON does not.
    SELECT document_id, data,
           CASE WHEN json_valid(data)
                 AND NOT regexp_matches(regexp_replace(data, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
                THEN data END AS doc
    FROM users_raw
), bounds AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.preferences.minExperience') NOT IN ('ARRAY', 'OBJECT')
                THEN doc ->> '$.preferences.minExperience' END AS min_text,
           CASE WHEN json_type(doc, '$.preferences.maxExperience') NOT IN ('ARRAY', 'OBJECT')
                THEN doc ->> '$.preferences.maxExperience' END AS max_text
    FROM parsed
)
SELECT *,
       CASE WHEN data IS NULL THEN 'no_data'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (doc ->> '$.state') IS DISTINCT FROM 'completed' THEN 'incomplete'
            WHEN len(list_filter([min_text, max_text], lambda bound: bound IS NOT NULL AND
                     (NOT regexp_full_match(bound, '[+-]?[0-9]+') OR try_cast(bound AS BIGINT) IS NULL))) > 0
                 THEN 'bad_bound'
            ELSE 'ok' END AS verdict
FROM bounds
