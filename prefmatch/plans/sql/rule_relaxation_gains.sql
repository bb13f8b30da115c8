-- uses: strict_verdicts
SELECT user_id,
       count(*) FILTER (experience_ok AND location_ok AND domain_ok AND leadership_ok) AS matched,
       count(*) FILTER (NOT experience_ok AND location_ok AND domain_ok AND leadership_ok) AS gain_experience,
       count(*) FILTER (experience_ok AND NOT location_ok AND domain_ok AND leadership_ok) AS gain_location,
       count(*) FILTER (experience_ok AND location_ok AND NOT domain_ok AND leadership_ok) AS gain_domain,
       count(*) FILTER (experience_ok AND location_ok AND domain_ok AND NOT leadership_ok) AS gain_leadership
FROM user_preferences LEFT JOIN strict_verdicts USING (user_id)
GROUP BY user_id
