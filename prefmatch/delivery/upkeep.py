"""Store maintenance between runs: compaction, migration and repair."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.delivery.stores import preferred_listing
from prefmatch.functions.times import timestamp_literal, utc_date
from prefmatch.matching.cooldown import (
    COOLDOWNS,
    Cooldowns,
    last_sent,
    filter_recent_sends,
)
from prefmatch.operators.joins import lookup
from prefmatch.sources.folders import materialize
from prefmatch.sources.tables import CHANGE, KeyedTable
from prefmatch.vocabulary import PAIR_KEYS, UNREAD

SEND = (*PAIR_KEYS, "sent_timestamp")


def compact_history(
    history: DataFrame, as_of: date, target: str, cooldowns: Cooldowns = COOLDOWNS
) -> DataFrame:
    """Write each user-job pair's latest send within the longest cooldown to a new directory, partitioned by date.

    The result can replace the full history when computing due matches on or after ``as_of``.
    """
    latest_sends = last_sent(
        filter_recent_sends(history, as_of, max(cooldowns.values()))
    )
    sent_at = F.col("last_sent")
    compacted = latest_sends.select(
        *PAIR_KEYS,
        sent_at.alias("sent_timestamp"),
        utc_date(sent_at).alias("sent_date")
    )
    # Rebalance to avoid small files while still splitting skewed date partitions.
    compacted.hint("rebalance", "sent_date").write.partitionBy("sent_date").parquet(
        target
    )
    return history.sparkSession.read.schema(compacted.schema).parquet(target)


def find_missing_legacy_sends(
    history: DataFrame, legacy_history: DataFrame
) -> DataFrame:
    """Return distinct legacy sends that have a job ID and are missing from ``history``. Null timestamps compare equal."""
    legacy_sends = legacy_history.filter(F.isnotnull("job_id")).withColumn(
        "job_id", F.col("job_id").cast("string")
    )

    # Sends after the last legacy timestamp cannot appear in both tables, so exclude them from the comparison.
    max_legacy_timestamp = legacy_history.agg(F.max("sent_timestamp")).scalar()
    overlap = history.filter(
        F.isnull("sent_timestamp") | (F.col("sent_timestamp") <= max_legacy_timestamp)
    )
    return (
        legacy_sends.select(*SEND, F.lit(False).alias("is_current"))
        .union(overlap.select(*SEND, F.lit(True)))
        .groupBy(*SEND)
        .agg(F.bool_or("is_current").alias("is_current"))
        .filter(~F.col("is_current"))
        .select(*SEND)
    )


def migrate_legacy_history(
    history: DataFrame, legacy_history: DataFrame, target: str, quarantine_path: str
) -> DataFrame:
    """Write the history plus any missing legacy sends to a new directory, tagging each row with its ``origin``.

    Legacy rows with a null job ID are written to a new directory at ``quarantine_path``. All current rows are
    retained, including duplicates.
    """
    legacy_history.filter(F.isnull("job_id")).write.parquet(quarantine_path)
    missing_sends = find_missing_legacy_sends(history, legacy_history)
    merged = history.select(*SEND, F.lit("current").alias("origin")).union(
        missing_sends.select(*SEND, F.lit("legacy"))
    )
    merged.write.parquet(target)
    return history.sparkSession.read.schema(merged.schema).parquet(target)


def lost_writes(
    stored: DataFrame, history: DataFrame, jobs_clean: DataFrame, now: datetime
) -> DataFrame:
    """Return corrected records for matches that are missing or stale relative to the history, for open jobs only.

    Future-dated sends are ignored. Columns that runs don't write keep their stored values.
    """
    latest_sends = last_sent(
        history.filter(F.col("sent_timestamp") <= timestamp_literal(now))
    )
    is_stale = F.isnull("matched_timestamp") | (
        F.col("matched_timestamp") < F.col("last_sent")
    )
    stale_matches = latest_sends.join(stored, list(PAIR_KEYS), "left").filter(is_stale)
    column_updates = {
        "status": F.lit(UNREAD),
        "title": F.col("listing.job_title"),
        "url": F.col("listing.job_url"),
        "matched_timestamp": F.col("last_sent"),
    }
    listings = jobs_clean.groupBy("job_id").agg(preferred_listing())
    return (
        lookup(stale_matches, listings, ["job_id"], "inner")
        .withColumns(column_updates)
        .select(*stored.columns)
    )


def repair_stored_matches(
    matches: KeyedTable,
    history: DataFrame,
    jobs_clean: DataFrame,
    now: datetime,
    label: str,
) -> DataFrame:
    """Upsert the ``lost_writes`` into the match store and return the written rows. ``label`` must be unused."""
    matches.merge(
        materialize(lost_writes(matches.read(), history, jobs_clean, now), "repairs"),
        label,
    )
    return matches.written(label).drop(CHANGE)
