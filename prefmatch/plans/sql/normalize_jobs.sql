-- uses: parse_experience, resolve_domains
SELECT source_url AS job_id, title AS job_title, url AS job_url, coalesce(places, []) AS locations, domains,
       min_exp, max_exp, is_student_job, leads_as AS leadership_level
FROM folded_postings AS posting
JOIN parse_experience AS years ON posting.experience_level IS NOT DISTINCT FROM years.experience_level
JOIN resolve_domains AS resolved ON posting.job_scope IS NOT DISTINCT FROM resolved.job_scope
