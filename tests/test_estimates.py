"""Tests that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from prefmatch.plans import audits
from prefmatch.plans.inputs import Inputs
from prefmatch.reports.cooldowns import GAP_PERCENTILES
from prefmatch.reports.sends import find_heavy_hitter_jobs, weekly_audience
from prefmatch.vocabulary import STATUSES
from tests.comparing import assert_same_rows, rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data(spark, request) -> Inputs:
    return Inputs(spark, request.getfixturevalue(request.param))


def test_weekly_audience_is_within_five_percent(data):
    pairs_by_week = defaultdict(list)
    for user_id, job_id, sent_at in rows(data.match_history.dropna()).elements():
        for week in (sent_at.date() - timedelta(days=sent_at.weekday()), None):
            pairs_by_week[week].append((user_id, job_id))

    report = audits.approx_audience(data.spark, data.folder).collect()
    assert Counter(row.week_start for row in report) == Counter(pairs_by_week.keys())
    for row in report:
        pairs = pairs_by_week[row.week_start]
        assert row.log_rows == len(pairs)
        for estimate, values in zip(
            (row.users, row.jobs, row.pairs), (*zip(*pairs), pairs)
        ):
            assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_weekly_audience_ignores_row_order_and_duplicates(data):
    history_df = data.match_history
    duplicated_df = history_df.union(history_df).repartition(7, "job_id")
    assert_same_rows(
        weekly_audience(duplicated_df).drop("log_rows"),
        weekly_audience(history_df).drop("log_rows"),
    )


def test_gap_percentile_rank_error_is_within_one_percent(data):
    status_by_user = dict(data.preferences().select("user_id", "status").collect())
    gaps = defaultdict(list)
    for previous, current in pairwise(sorted(rows(data.match_history.dropna()))):
        if previous[:2] == current[:2] and status_by_user.get(current[0]) in STATUSES:
            gaps[status_by_user[current[0]]].append(
                (current[2] - previous[2]) / timedelta(hours=1)
            )

    report = audits.approx_resend_gaps(data.spark, data.folder).collect()
    assert sorted(row[:2] for row in report) == sorted(
        (status, pct) for status in gaps for pct in GAP_PERCENTILES
    )
    for row in report:
        hours = sorted(gaps[row.status])
        assert row.gaps == len(hours)
        assert bisect_left(hours, row.gap_hours - 1e-6) <= (row.pct + 1) / 100 * len(
            hours
        )
        assert bisect_right(hours, row.gap_hours + 1e-6) >= (row.pct - 1) / 100 * len(
            hours
        )


def assert_heavy_jobs_found(history_df) -> None:
    counts = dict(history_df.groupBy("job_id").count().filter("count > 1").collect())
    total = history_df.count()
    report = find_heavy_hitter_jobs(history_df).collect()
    assert {job_id for job_id, count in counts.items() if count >= 0.002 * total} <= {
        row.job_id for row in report
    }
    for row in report:
        assert row.total_rows == total
        assert counts[row.job_id] >= 0.001 * total
        assert row.log_rows == pytest.approx(counts[row.job_id], abs=0.001 * total)


def test_finds_heavy_hitters_in_match_history(data):
    assert_heavy_jobs_found(data.match_history)


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    job_id_sql = "CASE WHEN id % 500 < 20 THEN id % 500 WHEN id % 1100 < 50 THEN 1000 + id % 1100 ELSE 2000 + id END"
    assert_heavy_jobs_found(
        spark.range(0, 500_000, numPartitions=5).selectExpr(
            f"string({job_id_sql}) AS job_id"
        )
    )
