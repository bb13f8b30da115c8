-- uses: lenient_verdicts
SELECT check_id, pair.user_id, job_id, full_name, job_title,
       coalesce(array_to_string([coalesce(item, '') FOR item IN user_domains], ', '), '') AS user_domains,
       coalesce(array_to_string([coalesce(item, '') FOR item IN user_locations], ', '), '') AS user_locations,
       coalesce(array_to_string(job_domains, ', '), '') AS job_domains,
       coalesce(array_to_string(job_locations, ', '), '') AS job_locations,
       domain_ok,
       CASE WHEN domain_ok THEN pair.experience_ok END AS experience_ok,
       CASE WHEN domain_ok AND pair.experience_ok THEN pair.location_ok END AS location_ok,
       CASE WHEN domain_ok AND pair.experience_ok AND pair.location_ok THEN pair.leadership_ok END AS leadership_ok,
       failed_rule
FROM pair_checks JOIN lenient_verdicts AS pair ON pair.user_id = pair_checks.user_id AND job_id = source_url
