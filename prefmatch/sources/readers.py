"""Read the input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from prefmatch.functions.json_values import JSON_OPTIONS
from prefmatch.sources import folders, schemas
from prefmatch.sources.default_catalog import default_catalog
from prefmatch.sources.tables import KeyedTable, Table, require_columns
from prefmatch.vocabulary import PAIR_KEYS

# Reader options by file format. The CSV options follow RFC 4180 and preserve quoted text verbatim.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", **JSON_OPTIONS},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def scan(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, JSON Lines or CSV. Malformed records fail the read; use the loaders to quarantine them instead."""
    return (
        spark.read.schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
        .format(file_format)
        .load(path)
    )


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet notification log. Job ids are returned as strings even if they were stored as integers."""
    file_schema = spark.read.parquet(path, recursiveFileLookup=True).schema
    require_columns(scan(spark, path, file_schema), schemas.MATCH_HISTORY.names, path)
    # Ids that exist only as partition values are read as strings, even if they look numeric.
    has_numeric_ids = "job_id" in file_schema.names and isinstance(
        file_schema["job_id"].dataType, IntegralType
    )
    history = scan(
        spark,
        path,
        schemas.LEGACY_HISTORY if has_numeric_ids else schemas.MATCH_HISTORY,
    )
    return history.select("user_id", F.col("job_id").cast("string"), "sent_timestamp")


def history_store(
    spark: SparkSession, folder: str, seed: DataFrame | None = None
) -> Table:
    """Return the notification log table stored in ``folder``."""
    schema = schemas.MATCH_HISTORY
    return Table(
        spark, folder, schema, seed, required=schema.names, order=["sent_timestamp"]
    )


def match_store(
    spark: SparkSession, folder: str, seed: DataFrame | None = None
) -> KeyedTable:
    """Return the matched jobs table stored in ``folder``."""
    return KeyedTable(
        spark,
        folder,
        schemas.MATCHED_JOBS,
        seed,
        required=[*PAIR_KEYS, "matched_timestamp"],
        keys=PAIR_KEYS,
    )


@dataclass(frozen=True)
class Dataset:
    """A folder of input tables, each a Parquet file or folder named ``<table>.parquet``.

    The ``match_history`` and ``matched_jobs`` stores read as empty if missing, and may also contain writes from
    matching cycles. A missing domain catalog falls back to the default catalog.
    """

    spark: SparkSession
    folder: str

    @property
    def users_raw(self) -> DataFrame:
        return self._table("users_raw", schemas.USERS_RAW)

    @property
    def profile_changes(self) -> DataFrame:
        return self._table("profile_changes", schemas.PROFILE_CHANGES)

    @property
    def jobs_clean(self) -> DataFrame:
        return self._table("jobs_clean", schemas.JOBS_CLEAN)

    @property
    def jobs_raw(self) -> DataFrame:
        return self._table("jobs_raw", schemas.JOBS_RAW)

    @property
    def match_history(self) -> DataFrame:
        store = history_store(self.spark, self.path("match_history"))
        return (
            scan_history(self.spark, store.folder)
            if _is_plain_parquet(store)
            else store.read()
        )

    @property
    def legacy_history(self) -> DataFrame:
        return self._table("legacy_history", schemas.LEGACY_HISTORY)

    @property
    def matched_jobs(self) -> DataFrame:
        store = match_store(self.spark, self.path("matched_jobs"))
        return (
            self._table("matched_jobs", store.schema)
            if _is_plain_parquet(store)
            else store.read()
        )

    @property
    def pair_checks(self) -> DataFrame:
        return self._table("pair_checks", schemas.PAIR_CHECKS)

    @property
    def domain_catalog(self) -> DataFrame:
        if not folders.exists(self.spark, self.path("domain_catalog")):
            return default_catalog(self.spark)
        return self._table("domain_catalog", schemas.DOMAIN_CATALOG)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return scan(self.spark, self.path(name), schema).select(*schema.names)


def _is_plain_parquet(store: Table) -> bool:
    return (
        any(folders.children(store.spark, store.folder)) and not store.was_written_to()
    )
