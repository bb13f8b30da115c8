"""Tests that Spark's physical plans scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from prefmatch.operators import joins
from prefmatch.plans import audits, diagnostics, matches
from tests.plans import count_join_output_rows, find_plan_nodes


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "plan",
    [
        matches.strict_matches,
        matches.lenient_matches,
        diagnostics.match_funnel,
        diagnostics.strict_funnel,
        diagnostics.rule_relaxation_gains,
        diagnostics.level_range_counts,
        diagnostics.interval_overlap_counts,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, small_dir, explain, plan):
    plan_text = explain(plan(spark, small_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "Python", "Pandas")
        if node in plan_text
    ]


@pytest.mark.parametrize(
    "plan",
    [
        matches.due_matches,
        diagnostics.rule_relaxation_gains,
        diagnostics.explain_strict_matches,
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, small_dir, explain, configure, plan
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:([0-9]+)", explain(plan(spark, small_dir), "codegen")
    )
    assert max(map(int, method_sizes)) <= 8000


def test_due_matches_pushes_down_sent_timestamp_filter(spark, small_dir, explain):
    filters = [
        line
        for line in explain(matches.due_matches(spark, small_dir)).splitlines()
        if "PushedFilters" in line
    ]
    assert any("GreaterThanOrEqual(sent_timestamp" in line for line in filters)


def test_json_documents_are_parsed_once(spark, small_dir, explain):
    assert (
        sum(
            "parseJson" in line
            for line in explain(matches.strict_matches(spark, small_dir)).splitlines()
        )
        == 1
    )


def test_jobs_above_broadcast_limit_use_salted_join(
    spark, small_dir, explain, configure
):
    assert "SortMergeJoin" not in explain(matches.strict_matches(spark, small_dir))
    configure({joins.BROADCAST_LIMIT_SETTING: "1000"})
    salted_plan = explain(matches.strict_matches(spark, small_dir))
    assert "SortMergeJoin" in salted_plan
    assert "_left_salt" in salted_plan


def test_lookup_against_aggregate_splits_skewed_partition(
    spark, explain, configure, without_broadcasts
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = joins.lookup(
        skewed_df,
        spark.range(100_000).groupBy(F.col("id").alias("key")).count(),
        ["key"],
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in explain(joined_df)


@pytest.mark.parametrize(
    "plan", [diagnostics.match_funnel, diagnostics.rule_relaxation_gains]
)
def test_pair_count_joins_scale_linearly_with_input(spark, medium_dir, large_dir, plan):
    assert count_join_output_rows(
        plan(spark, large_dir)
    ) <= 12 * count_join_output_rows(plan(spark, medium_dir))


def test_run_log_scans_history_once_and_partitions_by_pair_and_timestamp(
    spark, small_dir
):
    runs_df = audits.run_log(spark, small_dir)
    assert len(find_plan_nodes(runs_df, "Scan")) == 1
    assert re.search(
        "user_id.*job_id.*sent_timestamp",
        find_plan_nodes(runs_df, "Exchange")[-1].simpleString(9),
    )


def test_cooldown_violations_shuffle_by_pair_and_hour_then_by_pair(spark, small_dir):
    exchanges = (
        node.simpleString(9)
        for node in find_plan_nodes(
            audits.cooldown_violations(spark, small_dir), "Exchange"
        )
    )
    keys_per_shuffle = [
        exchange.count("#") for exchange in exchanges if "job_id" in exchange
    ]
    assert keys_per_shuffle[::-1] == [3, 2]
