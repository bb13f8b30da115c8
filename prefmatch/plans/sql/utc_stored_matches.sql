-- The stored matches with their times as UTC wall-clock times, whatever zone the connection is in.
SELECT * REPLACE (make_timestamp(epoch_us(matched_timestamp)) AS matched_timestamp) FROM matched_jobs
