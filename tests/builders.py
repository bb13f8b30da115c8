"""Test data builders. All people, jobs and URLs are fictional."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prefmatch.sources import schemas

# Sentinel for a missing document key, as opposed to a key with a null value.
ABSENT = object()


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def profile(state: object = "completed", **overrides: object) -> str:
    """Build a JSON profile with optional preference overrides. The defaults match ``job()`` and ``posting()``."""
    preferences = {
        "fullName": "Sam Example",
        "status": "experience_position",
        "minExperience": 3,
        "maxExperience": 5,
        "degree": "B.Sc",
        "managementInterest": "no_management",
        "managementLevel": ["team_lead"],
        "domains": ["software"],
        "locations": ["paris"],
    } | overrides
    present_fields = {
        key: value for key, value in preferences.items() if value is not ABSENT
    }
    return json.dumps({"state": state, "preferences": present_fields})


def job(job_id: str | None = "j", **overrides: object) -> dict:
    return {
        "job_id": job_id,
        "job_title": "Developer",
        "job_url": f"https://jobs.example/{job_id}",
        "is_student_job": False,
        "required_degrees": None,
        "experience_levels": [4],
        "locations": ["paris"],
        "domains": ["software"],
        "leadership_levels": [],
    } | overrides


def posting(source_url: str | None = "p", **overrides: object) -> dict:
    return {
        "source_url": source_url,
        "title": "Developer",
        "url": f"https://jobs.example/{source_url}",
        "locations": "Paris",
        "job_scope": "Software",
        "experience_level": "4 years",
        "leadership_level": None,
    } | overrides


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples. Missing columns default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(getattr(schemas, name.upper()), rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
