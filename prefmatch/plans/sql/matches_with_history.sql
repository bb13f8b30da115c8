-- uses: strict_matches, last_sent
SELECT DISTINCT strict_matches.*, sent.last_sent FROM strict_matches LEFT JOIN last_sent AS sent USING (user_id, job_id)
