-- uses: folded_postings
SELECT locations, count(*) AS postings, coalesce(places, []) AS slugs FROM folded_postings GROUP BY ALL
