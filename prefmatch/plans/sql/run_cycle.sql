-- uses: run_summary, due_pairs
SELECT run_summary.*,
       (SELECT count(*) FROM due_pairs ANTI JOIN matched_jobs USING (user_id, job_id)) AS inserted,
       (SELECT count(*) FROM due_pairs SEMI JOIN matched_jobs USING (user_id, job_id)) AS updated,
       (SELECT count(*) FROM due_pairs FULL JOIN matched_jobs USING (user_id, job_id)) AS stored_rows,
       (SELECT count(*) FROM match_history) + synced AS history_rows
FROM run_summary
