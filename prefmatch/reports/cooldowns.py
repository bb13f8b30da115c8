"""Cooldown compliance reports and simulations of alternative cooldown periods."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefmatch.functions.times import hours_between, utc_date
from prefmatch.matching.cooldown import (
    COOLDOWNS,
    Cooldowns,
    cooldown_days,
    matches_with_history,
    filter_recent_sends,
)
from prefmatch.operators.joins import lookup
from prefmatch.operators.totals import sum_by_keys, build_dimension_grid
from prefmatch.operators.windows import distinct_times_with_previous
from prefmatch.vocabulary import PAIR_KEYS, STATUSES

MAX_SIMULATED_COOLDOWN_DAYS = 30
GAP_PERCENTILES = (1, 25, 50, 75, 90, 99)

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def cooldown_violations(
    history: DataFrame, preferences: DataFrame, cooldowns: Cooldowns = COOLDOWNS
) -> DataFrame:
    """Return sends within the cooldown after the pair's previous send, based on the user's current status."""
    gap_days = F.datediff(
        utc_date(F.col("sent_timestamp")), utc_date(F.col("previous_sent"))
    )
    candidates = (
        _get_repeat_sends(history)
        .withColumn("gap_days", gap_days)
        .filter(F.col("gap_days") <= max(cooldowns.values()))
    )
    with_cooldowns = lookup(
        candidates, _user_cooldowns(preferences, cooldowns), ["user_id"], "inner"
    )
    return with_cooldowns.filter(F.col("gap_days") <= F.col("cooldown_days"))


def cooldown_replay(
    history: DataFrame, preferences: DataFrame, cooldowns: Cooldowns = COOLDOWNS
) -> DataFrame:
    """Replay the log with cooldowns enforced and return the retained sends, numbered per pair.

    Each cooldown starts at the last retained send, so a pair's sends are processed in order. Only the first
    send of a day can be retained, which limits each array to one element per day regardless of log volume.
    """
    daily_sends = (
        history.filter(F.isnotnull("sent_timestamp"))
        .groupBy(*PAIR_KEYS, utc_date(F.col("sent_timestamp")).alias("day"))
        .agg(F.min("sent_timestamp").alias("sent_timestamp"))
    )
    pairs = daily_sends.groupBy(*PAIR_KEYS).agg(
        F.sort_array(F.collect_list("sent_timestamp")).alias("sends")
    )

    def append_if_due(acc: Column, send: Column) -> Column:
        gap_days = F.datediff(utc_date(send), utc_date(F.element_at(acc, -1)))
        return F.when(
            gap_days > F.col("cooldown_days"), F.concat(acc, F.array(send))
        ).otherwise(acc)

    retained_sends = F.aggregate("sends", F.slice("sends", 1, 1), append_if_due)
    return (
        lookup(pairs, _user_cooldowns(preferences, cooldowns), ["user_id"])
        .select(
            *PAIR_KEYS, F.posexplode(retained_sends).alias("place", "sent_timestamp")
        )
        .select(*PAIR_KEYS, "sent_timestamp", (F.col("place") + 1).alias("send_no"))
    )


def cooldown_what_if(
    matches: DataFrame,
    history: DataFrame,
    as_of: date,
    max_days: int = MAX_SIMULATED_COOLDOWN_DAYS,
) -> DataFrame:
    """Count the rows and distinct users that would be due, per status and cooldown from 0 to ``max_days``.

    A row is due under any cooldown shorter than the time since its last send, and a user is due if any of
    their rows is. Matches are therefore aggregated into two histograms before the cooldowns are simulated.
    """
    days_since_send = F.datediff(F.lit(as_of), utc_date(F.col("last_sent")))
    wait_days = F.col("waited")
    per_user = (
        matches_with_history(matches, filter_recent_sends(history, as_of, max_days))
        .groupBy(
            "status",
            "user_id",
            F.coalesce(days_since_send, F.lit(max_days + 1)).alias("waited"),
        )
        .agg(F.count("*").alias("due_rows"))
        .filter(wait_days > 0)
    )
    is_max_wait = wait_days == F.max(wait_days).over(Window.partitionBy("user_id"))
    histogram = sum_by_keys(
        ["status", "waited"],
        per_user.withColumn("users", is_max_wait.cast("int")).drop("user_id"),
    )
    simulated = histogram.withColumn(
        "cooldown_days", F.explode(F.sequence(F.lit(0), wait_days - 1))
    ).drop("waited")
    grid = build_dimension_grid(
        matches.sparkSession, status=STATUSES, cooldown_days=range(max_days + 1)
    )
    return sum_by_keys(["status", "cooldown_days"], simulated, grid)


def resend_gap_percentiles(history: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return the repeat send count and approximate percentiles of hours between sends, per status."""
    statuses = preferences.select("user_id", "status").filter(
        F.col("status").isin(*STATUSES)
    )
    gap_hours = hours_between(F.col("previous_sent"), F.col("sent_timestamp"))
    percentiles = F.percentile_approx(
        "hours", [pct / 100 for pct in GAP_PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        lookup(
            _get_repeat_sends(history).select("user_id", gap_hours.alias("hours")),
            statuses,
            ["user_id"],
            "inner",
        )
        .groupBy("status")
        .agg(
            F.count("*").alias("gaps"),
            F.map_from_arrays(F.lit(list(GAP_PERCENTILES)), percentiles).alias(
                "by_pct"
            ),
        )
        .select("status", "gaps", F.explode("by_pct").alias("pct", "gap_hours"))
        .select("status", "pct", "gaps", "gap_hours")
    )


def _get_repeat_sends(history: DataFrame) -> DataFrame:
    """Return every send after a pair's first, with the previous send timestamp."""
    return distinct_times_with_previous(
        history, PAIR_KEYS, "sent_timestamp", "previous_sent"
    ).dropna()


def _user_cooldowns(preferences: DataFrame, cooldowns: Cooldowns) -> DataFrame:
    return preferences.select(
        "user_id", cooldown_days(cooldowns).alias("cooldown_days")
    )
