"""Audits of notification history, send frequency and cooldown compliance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prefmatch.matching import cooldown
from prefmatch.plans.inputs import DEFAULT_DATE, Inputs
from prefmatch.reports import cooldowns, sends


def last_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest send for each user-job pair in the notification log."""
    return cooldown.last_sent(Inputs(spark, data_dir).match_history)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past runs from the log: their sizes, duplicate writes and the gaps between them."""
    return sends.run_log(Inputs(spark, data_dir).match_history)


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs where the stored matches and the log disagree because one of a run's writes failed."""
    inputs = Inputs(spark, data_dir)
    return sends.sink_reconciliation(inputs.matched_jobs, inputs.match_history)


def notification_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's notification volume and peak week, to detect spam that per-job cooldowns allow."""
    return sends.notification_load(Inputs(spark, data_dir).match_history)


def match_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement rate of stored matches by user status and send count, to evaluate resends."""
    inputs = Inputs(spark, data_dir)
    return sends.match_engagement(
        inputs.matched_jobs, inputs.match_history, inputs.preferences()
    )


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of notified users, jobs and pairs, per week and overall."""
    return sends.weekly_audience(Inputs(spark, data_dir).match_history)


def approx_heavy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter jobs in the notification log, with estimated row counts."""
    return sends.find_heavy_hitter_jobs(Inputs(spark, data_dir).match_history)


def approx_resend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the resend interval per status, for comparison with the cooldowns."""
    inputs = Inputs(spark, data_dir)
    return cooldowns.resend_gap_percentiles(inputs.match_history, inputs.preferences())


def cooldown_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notifications that were resent before the cooldown expired."""
    inputs = Inputs(spark, data_dir)
    return cooldowns.cooldown_violations(inputs.match_history, inputs.preferences())


def cooldown_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as if every run had enforced the cooldown."""
    inputs = Inputs(spark, data_dir)
    return cooldowns.cooldown_replay(inputs.match_history, inputs.preferences())


def cooldown_what_if(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Count the notifications that would be sent under each cooldown from 0 to 30 days, for tuning."""
    inputs = Inputs(spark, data_dir)
    return cooldowns.cooldown_what_if(inputs.matches(), inputs.match_history, as_of)
