-- uses: strict_verdicts
SELECT user_id, job_id,
       coalesce(list_unique(list_intersect(user_locations, job_locations)), 0)::INTEGER AS shared_locations,
       coalesce(list_unique(list_intersect(user_domains, job_domains)), 0)::INTEGER AS shared_domains
FROM strict_verdicts
WHERE location_ok AND domain_ok
