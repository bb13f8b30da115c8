-- The raw postings, numbered, with their places, scopes and leadership level trimmed and in lower case.
SELECT jobs_raw.*, row_number() OVER () AS posting_no,
       list_transform(string_split(nullif(locations, ''), ','),
                      lambda piece: regexp_replace(lower(regexp_replace(piece, ends, '', 'g')), gap, '_', 'g'))
           AS places,
       list_transform(string_split(job_scope, ','),
                      lambda piece: lower(regexp_replace(piece, ends, '', 'g'))) AS scopes,
       regexp_replace(lower(regexp_replace(nullif(leadership_level, ''), ends, '', 'g')), gap, '_', 'g') AS leads_as
FROM jobs_raw, (SELECT '[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]+' AS gap, '^' || gap || '|' || gap || '$' AS ends)
