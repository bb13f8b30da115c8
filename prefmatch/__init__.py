"""Match users to job postings on Spark and track notification history."""
