-- uses: lenient_matches, posting_groups, utc_history, cooldowns
SELECT user_id, group_id, job_id, job_title, job_url, status,
       count(DISTINCT job_id) OVER (PARTITION BY user_id, group_id) AS postings, last_sent
FROM lenient_matches
JOIN posting_groups ON source_url = job_id
JOIN stated_preferences USING (user_id)
LEFT JOIN cooldowns USING (status)
LEFT JOIN (
    SELECT user_id, group_id, max(sent_timestamp) AS last_sent
    FROM utc_history
    JOIN (
        SELECT DISTINCT job_id, group_id
        FROM jobs_clean JOIN jobs_raw ON url = job_url JOIN posting_groups USING (source_url)
        WHERE url <> ''
    ) USING (job_id)
    GROUP BY ALL
) USING (user_id, group_id)
WHERE last_sent IS NULL OR DATE '2024-02-01' - last_sent::DATE > cooldown_days
QUALIFY row_number() OVER (PARTITION BY user_id, group_id
                           ORDER BY job_id, job_title NULLS FIRST, job_url NULLS FIRST) = 1
