-- uses: strict_survivors
SELECT user_id, status, ['experience', 'location', 'domain', 'leadership'][step] AS blocking_rule,
       [at_start, after_experience, after_location, after_domain][step] AS candidates
FROM (SELECT *, list_position([after_experience, after_location, after_domain, after_leadership], 0) AS step
      FROM strict_survivors)
WHERE after_leadership = 0
