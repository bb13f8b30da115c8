WITH RECURSIVE pages AS (
    SELECT DISTINCT source_url, nullif(url, '') AS url FROM jobs_raw WHERE source_url <> ''
), reached(source_url, other) AS (
    SELECT source_url, source_url FROM pages
    UNION
    SELECT reached.source_url, there.source_url
    FROM reached
    JOIN pages AS here ON here.source_url = reached.other
    JOIN pages AS there ON there.url = here.url
)
SELECT source_url, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY source_url
