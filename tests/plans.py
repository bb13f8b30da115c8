"""Helpers for inspecting a query's executed physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def walk_plan(plan) -> Iterator:
    """Yield a plan node and its descendants, including those inside adaptive query execution (AQE) stages."""
    yield plan
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        yield from walk_plan(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from walk_plan(plan.plan())
    for i in range(children.size()):
        yield from walk_plan(children.apply(i))


def find_plan_nodes(df: DataFrame, name: str) -> list:
    """Return the nodes of the executed plan whose name contains ``name``."""
    return [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if name in node.nodeName()
    ]


def count_join_output_rows(df: DataFrame) -> int:
    """Execute the query and return the total output row count of its joins."""
    df.collect()
    return sum(
        join.metrics().apply("numOutputRows").value()
        for join in find_plan_nodes(df, "Join")
    )


def shuffled_folders(df: DataFrame) -> set[str]:
    """Return the names of the Parquet directories scanned below any Exchange node."""
    nodes = (
        node
        for exchange in find_plan_nodes(df, "Exchange")
        for node in walk_plan(exchange)
    )
    return {
        node.relation().location().rootPaths().head().getName()
        for node in nodes
        if "parquet" in node.nodeName()
    }
