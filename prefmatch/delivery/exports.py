"""User-facing match digests and JSON exports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.delivery.stores import preferred_listing
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns, is_due, join_history
from prefmatch.operators.windows import top_n_per_group, with_row_number
from prefmatch.vocabulary import PAIR_KEYS, UNREAD

DIGEST_SIZE = 10
PAGE_SIZE = 100

# Spark's default JSON timestamp format truncates to milliseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_EXPORT_COLUMNS = ("job_id", "status", "title", "url", "matched_timestamp", "note")


def build_user_digests(
    matches: DataFrame,
    history: DataFrame,
    as_of: date,
    cooldowns: Cooldowns = COOLDOWNS,
    size: int = DIGEST_SIZE,
) -> DataFrame:
    """Return each user's top due jobs (never sent first, then least recently sent) and their total due job count."""
    due_df = join_history(matches.filter(F.isnotnull("job_id")), history).filter(
        is_due(as_of, cooldowns)
    )
    unique_pairs = due_df.groupBy(*PAIR_KEYS, "last_sent").agg(preferred_listing())
    return top_n_per_group(
        unique_pairs, ["user_id"], [F.asc_nulls_first("last_sent")], "job_id", size
    ).select(
        "user_id",
        "slot",
        "job_id",
        "listing.*",
        "last_sent",
        F.col("group_size").alias("due_jobs"),
    )


def export_user_matches(stored_matches: DataFrame, target: str) -> DataFrame:
    """Write one JSON document per user, with all their matches, to a new directory and read it back.

    Each document must fit in a single row. Use ``export_match_pages`` if some users have millions of matches.
    """
    return _write_and_read_json(
        stored_matches.groupBy("user_id").agg(*_document_fields()), target
    )


def export_match_pages(
    stored_matches: DataFrame, target: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like ``export_user_matches``, but paginated with at most ``page_size`` matches per document."""
    ranked = with_row_number(
        stored_matches,
        ["user_id"],
        [F.desc_nulls_last("matched_timestamp"), F.asc("job_id")],
        "place",
    )
    page = F.ceil(F.col("place") / page_size).alias("page")
    return _write_and_read_json(
        ranked.groupBy("user_id", page).agg(*_document_fields()), target
    )


def _document_fields() -> list[Column]:
    """Return aggregates for the counts and the match array, sorted by timestamp descending (nulls last), then job ID."""
    sortable_entry = F.struct(
        F.isnull("matched_timestamp").alias("undated"),
        (-F.unix_micros("matched_timestamp")).alias("age"),
        F.struct(*_EXPORT_COLUMNS).alias("job"),
    )
    return [
        F.count("*").alias("stored"),
        F.count_if(F.col("status") == UNREAD).alias("unread"),
        F.sort_array(F.collect_list(sortable_entry))["job"].alias("jobs"),
    ]


def _write_and_read_json(documents: DataFrame, target: str) -> DataFrame:
    documents.write.options(**JSON_OPTIONS).json(target)
    return (
        documents.sparkSession.read.schema(documents.schema)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(target)
    )
