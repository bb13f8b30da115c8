"""Notification log metrics per run, user and job, and reconciliation against stored matches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefmatch.functions.conditions import first_matching_label
from prefmatch.functions.times import utc_date, utc_week_start
from prefmatch.matching.cooldown import last_sent
from prefmatch.operators.joins import lookup
from prefmatch.operators.layout import repartition_for_fanout
from prefmatch.operators.totals import sum_by_keys, row_count
from prefmatch.operators.windows import with_previous_time
from prefmatch.vocabulary import PAIR_KEYS, UNREAD

PEAK_WINDOW_DAYS = 7

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
DISTINCT_SKETCH_BITS = 14

# Jobs with at least this fraction of log rows are always reported; jobs below half this fraction never are.
HEAVY_HITTER_FRACTION = 0.002

# Number of intermediate groups in the two-stage sketch merge, so that no single task receives every sketch.
MERGE_GROUPS = 256


def deduplicate_sends(history: DataFrame) -> DataFrame:
    """Deduplicate the notification log and drop rows with a null timestamp."""
    return (
        history.filter(F.isnotnull("sent_timestamp"))
        .select(*PAIR_KEYS, "sent_timestamp")
        .distinct()
    )


def run_log(history: DataFrame) -> DataFrame:
    """Return one row per run timestamp, with its volume, first-time pair count and previous run timestamp.

    The log is scanned once and reduced to distinct sends. One aggregation over four grouping sets yields all counts.
    Its state holds several entries per send, so the input is split into small partitions.
    """
    send_keys = [*PAIR_KEYS, "sent_timestamp"]
    sends = (
        repartition_for_fanout(history.dropna(subset="sent_timestamp"), *send_keys)
        .groupBy(*send_keys)
        .count()
    )
    grouping_sets = [
        ["sent_timestamp"],
        ["sent_timestamp", "user_id"],
        ["sent_timestamp", "job_id"],
        list(PAIR_KEYS),
    ]
    groups = (
        sends.withColumn("run_time", F.col("sent_timestamp"))
        .groupingSets(grouping_sets, "sent_timestamp", *PAIR_KEYS)
        .agg(
            F.min("run_time").alias("run_time"),
            F.sum("count").alias("log_rows"),
            F.count("*").alias("pairs"),
            *((F.grouping(name) == 0).alias(f"by_{name}") for name in PAIR_KEYS),
        )
    )
    by_user, by_job = (F.col(f"by_{name}") for name in PAIR_KEYS)
    runs = groups.groupBy("run_time").agg(
        *(
            F.sum(F.when(~by_user & ~by_job, F.col(name))).alias(name)
            for name in ("log_rows", "pairs")
        ),
        F.count_if(by_user & ~by_job).alias("users"),
        F.count_if(~by_user & by_job).alias("jobs"),
        F.count_if(by_user & by_job).alias("first_time_pairs"),
    )
    return with_previous_time(runs, [], "run_time", "previous_run")


def notification_load(
    history: DataFrame, window_days: int = PEAK_WINDOW_DAYS
) -> DataFrame:
    """Return each user's send count, active days and peak sends in a rolling window of ``window_days`` days.

    The window runs over daily counts, so it holds at most one row per day regardless of the user's send volume.
    """
    day = F.unix_date(utc_date(F.col("sent_timestamp"))).alias("day")
    daily_counts = deduplicate_sends(history).groupBy("user_id", day).count()
    user_window = Window.partitionBy("user_id").orderBy("day")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak_day = F.min(F.when(F.col("in_stretch") == F.col("peak"), F.col("day")))
    return (
        daily_counts.withColumn(
            "in_stretch",
            F.sum("count").over(user_window.rangeBetween(1 - window_days, 0)),
        )
        .withColumn("peak", F.max("in_stretch").over(unbounded_window))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("sends"),
            F.count("*").alias("active_days"),
            F.max("peak").alias("peak_sends"),
            F.date_from_unix_date(peak_day).alias("peak_end"),
        )
    )


def match_engagement(
    stored_matches: DataFrame, history: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return the fraction of stored matches that users acted on, by user status and the pair's send count."""
    send_counts = history.groupBy(*PAIR_KEYS).agg(
        F.count_distinct("sent_timestamp").alias("sends")
    )
    with_counts = (
        stored_matches.filter(F.isnotnull("status"))
        .join(send_counts, list(PAIR_KEYS), "left")
        .fillna({"sends": 0})
    )
    return (
        lookup(
            with_counts,
            preferences.select("user_id", F.col("status").alias("user_status")),
            ["user_id"],
        )
        .groupBy("user_status", "sends")
        .agg(
            F.count("*").alias("stored"),
            F.count_if(F.col("status") != UNREAD).alias("acted"),
        )
        .withColumn("acted_share", F.col("acted") / F.col("stored"))
    )


def sink_reconciliation(stored_matches: DataFrame, history: DataFrame) -> DataFrame:
    """Return pairs that differ between the two sinks, for example when only one of a run's writes succeeded."""
    matched_at = F.col("matched_timestamp")
    sent_at = F.col("last_sent")
    discrepancies = {
        "not_stored": F.isnull("is_stored"),
        "not_logged": F.isnull("log_rows"),
        "time_missing": F.isnull(matched_at) | F.isnull(sent_at),
        "store_behind": matched_at < sent_at,
        "log_behind": matched_at > sent_at,
    }
    return (
        stored_matches.select(*PAIR_KEYS, matched_at, F.lit(True).alias("is_stored"))
        .join(last_sent(history), list(PAIR_KEYS), "full")
        .select(
            *PAIR_KEYS,
            first_matching_label(discrepancies).alias("problem"),
            matched_at,
            sent_at,
        )
        .dropna(subset="problem")
    )


def weekly_audience(history: DataFrame) -> DataFrame:
    """Return log row counts and approximate distinct users, jobs and pairs, per week and overall.

    The log is scanned once and only sketches are shuffled. The grand total row, whose ``week_start`` is null,
    is computed from the union of the weekly sketches.
    """
    metric_keys = {"users": ["user_id"], "jobs": ["job_id"], "pairs": PAIR_KEYS}
    sketches = (
        history.filter(F.isnotnull("sent_timestamp"))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(
            utc_week_start(F.col("sent_timestamp")).alias("week_start"), "merge_group"
        )
        .agg(
            F.count("*").alias("log_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), DISTINCT_SKETCH_BITS).alias(name)
                for name, keys in metric_keys.items()
            ),
        )
    )

    def estimate_distinct(name: str) -> Column:
        # Unioning a sketch with itself removes its dependence on row order, so equal sets give equal estimates.
        sketch = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)

    estimates = sketches.rollup("week_start").agg(
        F.sum("log_rows").alias("log_rows"), *map(estimate_distinct, metric_keys)
    )
    total_row = history.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("date").alias("week_start")
    )
    return sum_by_keys(["week_start"], estimates, total_row)


def find_heavy_hitter_jobs(
    history: DataFrame, fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find the most frequent jobs in the log in one pass that shuffles only frequent-item sketches.

    A sketch of k items has an error of at most 3.5/k of all rows. Tracking 20/fraction items keeps the error below
    a fifth of ``fraction``, so a threshold of ``0.75 * fraction`` reliably separates heavy hitters from jobs
    below ``fraction / 2``.
    """
    max_items = int(20 / fraction)
    estimates = (
        history.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.expr(f"approx_top_k(job_id, {max_items}, {max_items})").alias("items"))
        .select(F.inline("items"))
    )
    return (
        sum_by_keys(["job_id"], estimates.toDF("job_id", "log_rows"))
        .withColumn("total_rows", row_count(history))
        .filter(F.col("log_rows") >= 0.75 * fraction * F.col("total_rows"))
    )
