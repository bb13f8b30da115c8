"""Tests that every plan with an exact result returns the same rows as its brute-force reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from prefmatch.plans import sql
from prefmatch.plans.index import PLANS
from tests.comparing import assert_same_rows, run_query

NAMES = [name for name in PLANS if name in sql.names()]


def run_all_plans(spark: SparkSession, data_dir: str) -> dict[str, Future]:
    """Run the plans concurrently, since single-threaded query planning dominates the runtime on small inputs."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda plan: plan(spark, data_dir).toArrow(), PLANS[name])
            for name in NAMES
        }


@pytest.fixture(scope="module")
def on_samples(spark, medium_dir) -> dict[str, Future]:
    return run_all_plans(spark, medium_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, awkward_dir) -> dict[str, Future]:
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return run_all_plans(no_broadcast_session, awkward_dir)


@pytest.mark.parametrize("name", NAMES)
def test_plan_matches_sql_on_sample_tables(on_samples, medium_dir, name):
    assert_same_rows(
        on_samples[name].result(), run_query(medium_dir, sql.load_statement(name))
    )


@pytest.mark.parametrize("name", NAMES)
def test_plan_matches_sql_on_edge_cases_with_shuffle_joins(
    on_awkward_rows, awkward_dir, name
):
    expected = run_query(awkward_dir, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(on_awkward_rows[name].result(), expected)
