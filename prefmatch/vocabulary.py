"""Domain constants for profiles, jobs and stored matches."""

# The state of a profile that is ready to be matched.
COMPLETED = "completed"

# Position types a user can search for.
STUDENT = "student_position"
BEGINNER = "no_experience_position"
EXPERIENCED = "experience_position"
STATUSES = (STUDENT, BEGINNER, EXPERIENCED)

# A user's interest in management roles.
NO_MANAGEMENT = "no_management"
MANAGEMENT_ONLY = "management_only"
MANAGEMENT_AND_INDIVIDUAL = "management_and_individual"
MANAGEMENT_INTERESTS = (NO_MANAGEMENT, MANAGEMENT_ONLY, MANAGEMENT_AND_INDIVIDUAL)

# Wildcard location that matches any other location.
REMOTE = "remote"

# Stored match statuses. Runs write UNREAD; users set the others.
UNREAD = "new"
LIKED = ("saved", "applied")
NOT_LIKED = ("viewed", "dismissed")

# Composite key of a stored match.
PAIR_KEYS = ("user_id", "job_id")
