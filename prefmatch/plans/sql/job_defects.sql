-- uses: domain_taxonomy
SELECT job_id, defect, count(*) AS job_rows
FROM (
    SELECT job_id, unnest([
        CASE WHEN job_id IS NULL THEN 'no_id' WHEN listings > 1 THEN 'conflict' END,
        CASE WHEN coalesce(list_count(experience_levels), 0) = 0 THEN 'no_levels' END,
        CASE WHEN coalesce(list_count(locations), 0) = 0 THEN 'no_locations' END,
        CASE WHEN coalesce(list_count(domains), 0) = 0 THEN 'no_domains' END,
        CASE WHEN is_student_job AND coalesce(list_count(required_degrees), 0) = 0 THEN 'no_degrees' END,
        CASE WHEN NOT list_has_all(known, domains) THEN 'unknown_domain' END
    ]) AS defect
    FROM (SELECT *, count(DISTINCT [job_title, job_url]) OVER (PARTITION BY job_id) AS listings FROM jobs_clean),
         (SELECT coalesce(list(domain_id), []) AS known FROM domain_taxonomy)
)
WHERE defect IS NOT NULL
GROUP BY ALL
