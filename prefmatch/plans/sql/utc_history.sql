-- The notification log with its times as UTC wall-clock times, whatever zone the connection is in.
SELECT user_id, job_id::VARCHAR AS job_id, make_timestamp(epoch_us(sent_timestamp)) AS sent_timestamp FROM match_history
