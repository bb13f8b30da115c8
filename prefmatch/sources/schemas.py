"""Schemas for all input tables. Columns may be null unless a schema's comment says otherwise."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
NUMBER = LongType()
FLAG = BooleanType()
TIME = TimestampType()
DATE = DateType()


def columns(base: StructType | None = None, /, **column_types: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


# The latest JSON document for each user. document_id is unique and non-null.
USERS_RAW = columns(document_id=TEXT, data=TEXT)

# Change log of user documents (creates, updates, deletes). Only data may be null; rows sharing a change_id are duplicates.
PROFILE_CHANGES = columns(
    change_id=NUMBER, document_id=TEXT, change_type=TEXT, changed_at=TIME, data=TEXT
)

# Open jobs with their requirements as arrays. May contain duplicate rows and ids.
JOBS_CLEAN = columns(
    job_id=TEXT,
    job_title=TEXT,
    job_url=TEXT,
    is_student_job=FLAG,
    required_degrees=TEXTS,
    experience_levels=ArrayType(NUMBER),
    locations=TEXTS,
    domains=TEXTS,
    leadership_levels=TEXTS,
)

# Free-text postings as shown on job boards. May contain duplicate rows and URLs.
JOBS_RAW = columns(
    source_url=TEXT,
    title=TEXT,
    url=TEXT,
    locations=TEXT,
    job_scope=TEXT,
    experience_level=TEXT,
    leadership_level=TEXT,
)

# One row per notification sent. The ids are never null.
MATCH_HISTORY = columns(user_id=TEXT, job_id=TEXT, sent_timestamp=TIME)

# Legacy notification log. job_id is numeric, or null where the original id was not a number.
LEGACY_HISTORY = columns(user_id=TEXT, job_id=NUMBER, sent_timestamp=TIME)

# User-facing matches, one row per non-null (user_id, job_id) pair. Runs never write the note column.
MATCHED_JOBS = columns(
    user_id=TEXT,
    job_id=TEXT,
    status=TEXT,
    title=TEXT,
    url=TEXT,
    matched_timestamp=TIME,
    note=TEXT,
)

# Requests to check one user against one posting. check_id is unique and non-null.
PAIR_CHECKS = columns(check_id=NUMBER, user_id=TEXT, source_url=TEXT, asked_at=TIME)

# Job domains by category: a small, manually maintained lookup table that does not grow with the other tables.
DOMAIN_CATALOG = columns(
    category_no=NUMBER, category=TEXT, entries=ArrayType(columns(id=TEXT, title=TEXT))
)
