-- uses: folded_postings
SELECT leadership_level, count(*) AS postings, leads_as AS slug FROM folded_postings GROUP BY ALL
