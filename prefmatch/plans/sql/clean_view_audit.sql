-- uses: normalize_jobs
WITH pooled AS (
    SELECT side, job_url, count(*) AS job_rows, coalesce(bool_or(is_student_job), false) AS for_students,
           list_sort(list_distinct([item FOR item IN flatten(list(locations)) IF item <> ''])) AS places,
           list_sort(list_distinct([item FOR item IN flatten(list(domains)) IF item <> ''])) AS fields
    FROM (SELECT 'clean' AS side, job_url, locations, domains, is_student_job FROM jobs_clean
          UNION ALL
          SELECT 'raw', job_url, locations, domains, is_student_job FROM normalize_jobs)
    WHERE job_url <> ''
    GROUP BY side, job_url
)
SELECT job_url, coalesce(clean.job_rows, 0) AS clean_rows, coalesce(raw.job_rows, 0) AS raw_rows,
       clean.places = raw.places AS same_locations, clean.fields = raw.fields AS same_domains,
       clean.for_students = raw.for_students AS same_student
FROM (FROM pooled WHERE side = 'clean') AS clean FULL JOIN (FROM pooled WHERE side = 'raw') AS raw USING (job_url)
