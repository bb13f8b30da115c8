"""Read and write Parquet directories bucketed by key, so that joins on those keys avoid a shuffle.

Spark tracks bucketing only in its catalog. A directory is temporarily registered as an external table to write
it or plan a scan, and an empty marker file in the directory records the bucket count in its name.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prefmatch.sources import folders

_MARKER = "_BUCKETS_"


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int, **options: str
) -> None:
    """Write a new bucketed directory without a shuffle. Each task writes one file per bucket it has rows for."""
    spark = df.sparkSession
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.write.bucketBy(buckets, *keys)
            .option("compression", "zstd")
            .options(**options)
        )
        writer.saveAsTable(
            table_name, "parquet", path=folders.qualify_path(spark, path)
        )
    folders.touch(spark, f"{path}/{_MARKER}{buckets}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a directory bucketed by ``keys``, falling back to plain Parquet if the marker file is missing."""
    marker = next(folders.children(spark, path, f"{_MARKER}*"), None)
    if marker is None:
        return spark.read.schema(schema).parquet(path)
    bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {int(marker.removeprefix(_MARKER))} BUCKETS"
    location = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def materialize_bucketed(
    df: DataFrame, label: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Materialize like ``folders.materialize``, shuffling once so later joins on ``keys`` reuse the bucketing."""
    path = f"{folders.create_working_folder(df.sparkSession, label)}/rows"
    write_bucketed(df.repartition(buckets, *keys), path, keys, buckets)
    return read_bucketed(df.sparkSession, path, df.schema.toNullable(), keys)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    table_name = f"prefmatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
