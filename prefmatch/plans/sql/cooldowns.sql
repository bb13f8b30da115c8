-- The days to wait before a repeat, by user status.
SELECT * FROM (VALUES ('student_position', 3), ('no_experience_position', 3), ('experience_position', 14))
    AS waits(status, cooldown_days)
