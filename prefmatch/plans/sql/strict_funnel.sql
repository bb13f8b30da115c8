-- uses: strict_survivors
SELECT status, count(*) AS users,
       sum(at_start - after_experience)::BIGINT AS failed_experience,
       sum(after_experience - after_location)::BIGINT AS failed_location,
       sum(after_location - after_domain)::BIGINT AS failed_domain,
       sum(after_domain - after_leadership)::BIGINT AS failed_leadership,
       sum(after_leadership)::BIGINT AS matched
FROM strict_survivors
GROUP BY status
