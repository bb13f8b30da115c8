"""Tests that pair counting needs little driver memory: query plans stay small and broadcasts are size-checked."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row

from prefmatch.operators import joins
from prefmatch.plans import diagnostics
from tests.builders import job, posting, profile, write_tables
from tests.comparing import rows
from tests.plans import count_join_output_rows, find_plan_nodes

MAX_SHUFFLES = 7


@pytest.fixture
def steps(spark, monkeypatch) -> Callable[..., list[DataFrame]]:
    """Provide a function that builds a report and returns its materialized intermediates, followed by the report."""
    materialized_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        materialized_dfs.append(writer._df)
        original_write(writer, path)

    def capture_steps(plan: Callable[..., DataFrame], folder: str) -> list[DataFrame]:
        materialized_dfs.clear()
        report_df = plan(spark, folder)
        return [*materialized_dfs, report_df]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return capture_steps


@pytest.fixture
def data_dir(tmp_path) -> str:
    users = [("near", profile()), ("far", profile(locations=["oslo"]))]
    return write_tables(
        tmp_path, users_raw=users, jobs_clean=[job()], jobs_raw=[posting()]
    )


def max_shuffle_count(dfs: list[DataFrame]) -> int:
    return max(len(find_plan_nodes(df, "Exchange")) for df in dfs)


def test_match_funnel_keeps_query_plans_small(steps, data_dir):
    dfs = steps(diagnostics.match_funnel, data_dir)
    assert max_shuffle_count(dfs) <= MAX_SHUFFLES
    assert [row.pairs for row in sorted(dfs[-1].collect())] == [0, 0, 1, 0, 1]
    assert not any(
        find_plan_nodes(df, node)
        for df in dfs
        for node in ("CartesianProduct", "NestedLoop", "Python")
    )


def test_join_output_of_materialized_steps_scales_linearly(
    steps, medium_dir, large_dir
):
    def count_total_join_rows(folder: str) -> int:
        return sum(
            count_join_output_rows(df)
            for df in steps(diagnostics.match_funnel, folder)
            if find_plan_nodes(df, "Join")
        )

    assert count_total_join_rows(large_dir) <= 12 * count_total_join_rows(medium_dir)


def test_shared_terms_over_limit_are_not_broadcast_despite_small_files(
    steps, configure, tmp_path
):
    configure({joins.BROADCAST_LIMIT_SETTING: "1000"})
    lists = {
        name: [f"{name}_{i}" for i in range(6)] for name in ("locations", "domains")
    }
    jobs = [
        job("fit", **lists),
        job("senior", experience_levels=[9], **lists),
        job("far", domains=lists["domains"]),
    ]
    folder = write_tables(
        tmp_path, users_raw=[("u", profile(**lists))], jobs_clean=jobs
    )
    dfs = steps(diagnostics.rule_relaxation_gains, folder)
    assert not any(find_plan_nodes(df, "BroadcastExchange") for df in dfs)
    assert rows(dfs[-1]) == {("u", 1, 1, 1, 0, 0): 1}


def test_strict_funnel_keeps_query_plans_small(steps, data_dir):
    dfs = steps(diagnostics.strict_funnel, data_dir)
    assert max_shuffle_count(dfs) <= MAX_SHUFFLES
    assert rows(dfs[-1]) == {("experience_position", 2, 0, 1, 0, 0, 1): 1}


def test_unmatched_users_keeps_query_plans_small_and_respects_broadcast_limit(
    steps, configure, data_dir
):
    configure({joins.BROADCAST_LIMIT_SETTING: "10"})
    dfs = steps(diagnostics.unmatched_users, data_dir)
    assert max_shuffle_count(dfs) <= MAX_SHUFFLES
    assert dfs[-1].collect() == [("far", "experience_position", "location", 1)]
    assert not any(find_plan_nodes(df, "BroadcastExchange") for df in dfs)


def test_large_values_in_long_arrays_are_not_collected_or_inlined_in_plans(
    spark, steps, monkeypatch, tmp_path
):
    # Synthetic malformed town names.
    padding = "x" * 2000
    towns = [f"{padding}{i}" for i in range(20)]
    locations_by_user = {
        "one": towns[:1],
        "overlapping": towns[5:15],
        "apart": towns[10:],
    }
    users = [
        (name, profile(locations=locations))
        for name, locations in locations_by_user.items()
    ]
    users.append(("cook", profile(locations=towns[:12], domains=["catering"])))
    folder = write_tables(
        tmp_path, users_raw=users, jobs_clean=[job("wide", locations=towns[:10]), job()]
    )
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect

    def spy_collect(df: DataFrame) -> list[Row]:
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", spy_collect)
    dfs = steps(diagnostics.unmatched_users, folder)
    assert not any(padding in df._jdf.queryExecution().toString() for df in dfs)
    assert not any(padding in str(result) for result in collected)
    assert rows(dfs[-1]) == {
        ("apart", "experience_position", "location", 2): 1,
        ("cook", "experience_position", "domain", 1): 1,
    }
