"""Helpers for comparing Spark and DuckDB results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_query(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> Counter:
    """Return rows as a multiset of tuples, with timestamps in UTC and floats rounded to 12 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra: {extra.most_common(3)}, missing: {missing.most_common(3)}"


def _kind(type_: pa.DataType) -> object:
    """Normalize an Arrow type, ignoring Spark/DuckDB differences in time zones, nullability and list element names."""
    if pa.types.is_list(type_):
        return [_kind(type_.value_type)]
    if pa.types.is_struct(type_):
        return {field.name: _kind(field.type) for field in type_}
    return "timestamp" if pa.types.is_timestamp(type_) else str(type_)


def _normalize_value(value):
    match value:
        case list():
            return tuple(map(_normalize_value, value))
        case dict():
            return tuple(map(_normalize_value, value.values()))
        case datetime():
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        case float():
            return float(f"{value:.12g}")
        case _:
            return value
