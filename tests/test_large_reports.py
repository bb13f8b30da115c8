"""Tests that reports keep their work distributed, even when input file sizes are misleading."""

import pytest

from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.operators import layout
from prefmatch.plans import audits, diagnostics, matches
from prefmatch.reports.market import due_by_category
from prefmatch.sources import schemas
from tests.builders import at, make_df, job, posting, profile, write_tables
from tests.comparing import rows
from tests.plans import find_plan_nodes, walk_plan


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path, users_raw=[("u", profile())], jobs_clean=[job()], jobs_raw=[posting()]
    )


@pytest.mark.parametrize(
    "plan",
    [
        diagnostics.estimate_match_volume,
        diagnostics.match_funnel,
        diagnostics.rule_relaxation_gains,
        diagnostics.strict_funnel,
        diagnostics.unmatched_users,
    ],
)
def test_terms_from_small_files_are_not_auto_broadcast(spark, data_dir, plan):
    broadcast_nodes = (
        node
        for exchange in find_plan_nodes(plan(spark, data_dir), "BroadcastExchange")
        for node in walk_plan(exchange)
    )
    assert not any("_term#" in node.output().toString() for node in broadcast_nodes)


def test_category_join_is_salted_for_skewed_jobs(spark, without_broadcasts):
    catalog = {
        "category_no": 1,
        "category": "c",
        "entries": [{"id": name, "title": name} for name in "ab"],
    }
    jobs_df = make_df(
        spark,
        schemas.JOBS_CLEAN,
        [job("popular", domains=["a", "b"]), job("rare", domains=["a"])],
    )
    due_df = spark.range(1002).selectExpr(
        "string(id % 1001) AS user_id", "IF(id < 1000, 'popular', 'rare') AS job_id"
    )
    report_df = due_by_category(
        due_df,
        jobs_df,
        Taxonomy.load(make_df(spark, schemas.DOMAIN_CATALOG, [catalog])),
    )
    heading_joins = [
        join
        for join in find_plan_nodes(report_df, "Join")
        if "headings" in join.output().toString()
    ]
    user_joins = [
        join for join in heading_joins if "user_id" in join.output().toString()
    ]
    assert user_joins and all(
        "_left_salt" in join.simpleString(9) for join in user_joins
    )
    assert rows(report_df) == {
        ("domain", "c", "a", 1002, 1001, 2): 1,
        ("domain", "c", "b", 1000, 1000, 1): 1,
        ("category", "c", None, 1002, 1001, 2): 1,
        ("total", None, None, 1002, 1001, 2): 1,
    }


def test_run_log_partition_count_scales_with_history_size(spark, tmp_path, monkeypatch):
    first, second = at("2024-01-01"), at("2024-01-02")
    history = [
        (f"u{i}", f"j{i % 7}", sent_at)
        for i in range(2000)
        for sent_at in (first, second, second)
    ]
    folder = write_tables(tmp_path, match_history=history)
    min_partitions = 3 * layout.get_shuffle_task_count(spark)
    file_size = (tmp_path / "match_history.parquet").stat().st_size
    monkeypatch.setattr(
        layout, "PORTION_BYTES", file_size // min_partitions, raising=False
    )
    runs_df = audits.run_log(spark, folder)
    assert find_plan_nodes(runs_df, "Exchange")[-1].numPartitions() >= min_partitions
    assert rows(runs_df) == {
        (first, 2000, 2000, 2000, 7, 2000, None): 1,
        (second, 4000, 2000, 2000, 7, 0, first): 1,
    }


def test_matches_are_deduplicated_by_group_in_one_shuffle(spark, data_dir):
    exchanges = find_plan_nodes(matches.due_once_per_group(spark, data_dir), "Exchange")
    assert sum("user_id" in exchange.simpleString(9) for exchange in exchanges) == 1
