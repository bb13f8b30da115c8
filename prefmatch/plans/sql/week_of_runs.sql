-- The times of four runs in one week.
SELECT * FROM (
    VALUES (1, TIMESTAMP '2024-02-01 12:00:00'), (2, TIMESTAMP '2024-02-03 12:00:00'),
           (3, TIMESTAMP '2024-02-05 12:00:00'), (4, TIMESTAMP '2024-02-08 12:00:00')
) AS runs(run_no, run_time)
