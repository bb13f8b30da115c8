"""Load exported files into Parquet and quarantine invalid records."""

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prefmatch.functions.conditions import first_matching_label
from prefmatch.functions.json_values import is_single_json_object, blank_long_keys
from prefmatch.matching.profiles import INCOMPLETE, OK, classify_documents
from prefmatch.operators.layout import with_columns_once
from prefmatch.sources import folders, schemas
from prefmatch.sources.readers import FORMAT_OPTIONS

# Record-level rejection reasons: the record could not be parsed, or its id is missing.
UNREADABLE = "unreadable"
NO_ID = "no_id"

_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unread_text"}


@dataclass(frozen=True)
class LoadResult:
    """The two output tables of a load. Every input record appears exactly once, in one of them.

    Both have a ``verdict`` column. Quarantined rows also have ``unread_text``: the raw record, if parsing failed.
    """

    accepted: DataFrame
    quarantined: DataFrame


def load_user_export(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load user documents from JSON Lines. Incomplete profiles are accepted, since they may be completed later."""
    records = classify_documents(_read_json_lines(spark, source, schemas.USERS_RAW))
    verdict = F.coalesce(_rejection_reason("document_id"), "verdict")
    return _write_accepted_and_quarantined(
        records.withColumn("verdict", verdict), target, accept=(OK, INCOMPLETE)
    )


def load_clean_jobs(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load cleaned jobs from JSON Lines. Jobs without an id are quarantined, since their matches can't be stored."""
    jobs = _read_json_lines(spark, source, schemas.JOBS_CLEAN)
    return _write_accepted_and_quarantined(
        jobs.withColumn("verdict", F.coalesce(_rejection_reason("job_id"), F.lit(OK))),
        target,
    )


def load_raw_jobs_csv(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load free-text postings from CSV files with a header. Values are kept verbatim, but empty strings become null.

    Quoted fields may contain line breaks, so the files are not splittable: provide many files for parallelism.
    Each file may use LF or CRLF line endings.
    """
    postings = _read_csv(spark, source, schemas.JOBS_RAW)
    return _write_accepted_and_quarantined(
        postings.withColumn(
            "verdict",
            first_matching_label({UNREADABLE: F.isnotnull("unread_text")}, OK),
        ),
        target,
    )


def _read_json_lines(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Parse each non-blank line into one row. Spark's JSON reader would drop anything after a line's first object."""
    line, text = F.col("value"), F.col("text")
    lines = with_columns_once(
        spark.read.text(source).filter(line.rlike(r"\S")), text=blank_long_keys(line)
    )
    record = F.from_json(
        text,
        _with_corrupt_record_column(schema),
        FORMAT_OPTIONS["json"] | _PERMISSIVE_OPTIONS,
    )
    parsed = with_columns_once(
        lines, record=record, is_one_object=is_single_json_object(text)
    )
    corrupt_record = F.when(
        ~F.col("is_one_object") | F.isnotnull("record.unread_text"), line
    )
    return parsed.select(
        *(f"record.{name}" for name in schema.names),
        corrupt_record.alias("unread_text"),
    )


def _read_csv(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read each CSV file with its header's line separator. Spark's auto-detection would also rewrite it in fields."""
    lines = spark.read.text(source, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    line_sep = F.when(F.col("value").endswith("\r"), "\r\n").otherwise("\n")
    file_line_seps = (
        lines.select(
            "_metadata.file_path",
            line_sep.alias("line_end"),
            F.monotonically_increasing_id().alias("line"),
        )
        .groupBy("file_path")
        .agg(F.min_by("line_end", "line"))
    )
    paths_by_line_sep: dict[str, list[str]] = {"\n": []}
    for file_uri, line_sep in file_line_seps.toLocalIterator():
        paths_by_line_sep.setdefault(line_sep, []).append(
            folders.escape_glob(unquote(file_uri))
        )
    reader = spark.read.options(**FORMAT_OPTIONS["csv"] | _PERMISSIVE_OPTIONS).schema(
        _with_corrupt_record_column(schema)
    )
    return reduce(
        DataFrame.union,
        (
            reader.csv(paths, lineSep=line_sep)
            for line_sep, paths in paths_by_line_sep.items()
        ),
    )


def _with_corrupt_record_column(schema: StructType) -> StructType:
    return schemas.columns(schema, unread_text=schemas.TEXT)


def _rejection_reason(id_column: str) -> Column:
    return first_matching_label(
        {UNREADABLE: F.isnotnull("unread_text"), NO_ID: F.isnull(id_column)}
    )


def _write_accepted_and_quarantined(
    records: DataFrame, target: str, accept: tuple[str, ...] = (OK,)
) -> LoadResult:
    """Write both tables in one pass, as ``table=accepted`` and ``table=quarantine`` in a new folder."""
    routed = records.withColumn(
        "table",
        first_matching_label(
            {"accepted": F.col("verdict").isin(*accept)}, "quarantine"
        ),
    )
    routed.write.partitionBy("table").parquet(target)
    output_df = records.sparkSession.read.schema(routed.schema).parquet(target)
    return LoadResult(
        accepted=output_df.filter(F.col("table") == "accepted").drop(
            "table", "unread_text"
        ),
        quarantined=output_df.filter(F.col("table") == "quarantine").drop("table"),
    )
