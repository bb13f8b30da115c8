"""Suppress matches that were recently sent to the user.

Cooldowns are measured in UTC calendar days and depend on the user's current status. A pair is due again once more
than that many days have passed. If a status has no configured cooldown, its matches are never resent.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import null_as_false
from prefmatch.functions.times import start_of_day, utc_date
from prefmatch.vocabulary import BEGINNER, EXPERIENCED, PAIR_KEYS, STUDENT

Cooldowns = Mapping[str, int]

# Days to wait before resending the same job to a user, by status.
COOLDOWNS: Cooldowns = MappingProxyType({STUDENT: 3, BEGINNER: 3, EXPERIENCED: 14})


def cooldown_days(cooldowns: Cooldowns = COOLDOWNS) -> Column:
    """Return the cooldown in days for the row's ``status``, or null if none is configured."""
    cases = (
        F.when(F.col("status") == status, days) for status, days in cooldowns.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("int"))


def due_on(cooldowns: Cooldowns = COOLDOWNS) -> Column:
    """Return the earliest resend date, based on the row's ``status`` and ``last_sent`` timestamp."""
    return F.date_add(utc_date(F.col("last_sent")), cooldown_days(cooldowns) + 1)


def is_due(as_of: date, cooldowns: Cooldowns = COOLDOWNS) -> Column:
    return F.col("last_sent").isNull() | null_as_false(
        due_on(cooldowns) <= F.lit(as_of)
    )


def last_sent(history: DataFrame) -> DataFrame:
    """Return each pair's latest send timestamp (null if all its timestamps are null) and row count."""
    return history.groupBy(*PAIR_KEYS).agg(
        F.max("sent_timestamp").alias("last_sent"), F.count("*").alias("log_rows")
    )


def filter_recent_sends(
    history: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Return the sends within the lookback window, including future-dated ones.

    The filter uses the raw timestamp column so that predicate pushdown lets the Parquet scan skip older data.
    """
    return history.filter(
        F.col("sent_timestamp") >= start_of_day(as_of - timedelta(days=lookback_days))
    )


def join_history(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``last_sent`` to each match. The history is aggregated to one row per pair before the join."""
    return matches.join(last_sent(history), list(PAIR_KEYS), "left").select(
        *matches.columns, "last_sent"
    )


def matches_with_history(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct matches with ``last_sent``. Deduplication runs after the join to reuse its shuffle."""
    return join_history(matches, history).distinct()


def due_matches(
    matches: DataFrame,
    history: DataFrame,
    as_of: date,
    cooldowns: Cooldowns = COOLDOWNS,
) -> DataFrame:
    """Return the distinct strict matches that were never sent or whose cooldown has expired."""
    with_last_sent = join_history(
        matches, _get_sends_in_cooldown(history, as_of, cooldowns)
    )
    return with_last_sent.filter(is_due(as_of, cooldowns)).drop("last_sent").distinct()


def held_matches(
    matches: DataFrame,
    history: DataFrame,
    as_of: date,
    cooldowns: Cooldowns = COOLDOWNS,
) -> DataFrame:
    """Return the strict matches still in cooldown, with their last send timestamp and next due date."""
    return (
        matches.join(
            last_sent(_get_sends_in_cooldown(history, as_of, cooldowns)),
            list(PAIR_KEYS),
        )
        .filter(~is_due(as_of, cooldowns))
        .select(*PAIR_KEYS, "status", "last_sent", due_on(cooldowns).alias("due_on"))
        .distinct()
    )


def get_unsent_matches(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct matches with no send timestamp anywhere in the history."""
    sent_pairs = (
        history.filter(F.col("sent_timestamp").isNotNull())
        .select(*PAIR_KEYS)
        .distinct()
    )
    return matches.join(sent_pairs, list(PAIR_KEYS), "left_anti").distinct()


def _get_sends_in_cooldown(
    history: DataFrame, as_of: date, cooldowns: Cooldowns
) -> DataFrame:
    """Return the history rows that could still suppress a strict match."""
    if not COOLDOWNS.keys() <= cooldowns.keys():
        return history
    return filter_recent_sends(history, as_of, max(cooldowns.values()))
