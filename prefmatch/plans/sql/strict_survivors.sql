-- For each user, the job rows left before and after each strict rule in turn.
-- uses: strict_verdicts
SELECT user_id, users.status, count(experience_ok) AS at_start,
       count(*) FILTER (experience_ok) AS after_experience,
       count(*) FILTER (experience_ok AND location_ok) AS after_location,
       count(*) FILTER (experience_ok AND location_ok AND domain_ok) AS after_domain,
       count(*) FILTER (experience_ok AND location_ok AND domain_ok AND leadership_ok) AS after_leadership
FROM user_preferences AS users LEFT JOIN strict_verdicts USING (user_id)
GROUP BY ALL
