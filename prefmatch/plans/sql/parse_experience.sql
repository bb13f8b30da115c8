WITH found AS (
    SELECT experience_level, count(*) AS postings,
           regexp_extract(regexp_replace(experience_level, '[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]', ' ', 'g'),
                          '([0-9]+) *- *([0-9]+)', ['low', 'high']) AS span,
           regexp_extract(experience_level, '([0-9]+)\+', 1) AS plus,
           regexp_extract(experience_level, '\b[0-9]\b') AS single
    FROM jobs_raw
    GROUP BY experience_level
), chosen AS (
    SELECT *, CASE WHEN span.low <> '' THEN ['range', span.low, span.high]
                   WHEN plus <> '' THEN ['plus', plus, '99']
                   WHEN single <> '' THEN ['single', single, single]
                   ELSE ['default', '0', '99'] END AS reading
    FROM found
)
SELECT experience_level, postings, reading[1] AS rule_name,
       coalesce(try_cast(reading[2] AS BIGINT), 9223372036854775807) AS min_exp,
       coalesce(try_cast(reading[3] AS BIGINT), 9223372036854775807) AS max_exp,
       coalesce(contains(experience_level, 'B.Sc') OR contains(experience_level, 'M.Sc'), false) AS is_student_job
FROM chosen
