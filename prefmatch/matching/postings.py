"""Parse free-text postings collected from job boards into typed job records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.experience import has_student_marker, parse_experience_years
from prefmatch.functions.reuse import built_once
from prefmatch.functions.text import split_on_commas, fold, slug
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.operators.layout import repartition_if_small


def normalize_locations(text: Column) -> Column:
    """Slugify each comma-separated location, preserving order, duplicates and blank entries."""
    return F.transform(split_on_commas(text), slug)


def normalize_leadership(text: Column) -> Column:
    """Slugify the whole text, or return null if it is null or empty."""
    return F.when(text != "", slug(text))


def parse_scopes(text: Column) -> Column:
    """Split a posting's comma-separated scopes and normalize them for taxonomy lookup."""
    return F.transform(split_on_commas(text), fold)


def resolve_domains(postings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``domains``: the domain id of each scope, preserving order and duplicates. Unknown scopes are dropped."""
    resolved = taxonomy.with_domains(
        postings.withColumn("domains", _scopes()), "domains", "domains"
    )
    return resolved.withColumn("domains", F.array_compact("domains"))


def with_experience_years(jobs_raw: DataFrame) -> DataFrame:
    """Add ``rule_name``, ``min_exp``, ``max_exp`` and ``is_student_job``, parsed from the experience text."""
    return jobs_raw.select("*", *_years_columns())


def normalize_jobs(jobs_raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return one typed row per posting, using the job board's ``source_url`` as the job id."""
    return with_experience_years(
        resolve_domains(repartition_if_small(jobs_raw), taxonomy)
    ).select(*_normalized_columns())


def rename_job_list_columns(jobs: DataFrame) -> DataFrame:
    """Rename the list columns of cleaned or normalized jobs to avoid collisions with user columns in a join."""
    return jobs.withColumnsRenamed(
        {"locations": "job_locations", "domains": "job_domains"}
    )


@built_once
def _scopes() -> Column:
    return parse_scopes(F.col("job_scope"))


@built_once
def _years_columns() -> tuple[Column, ...]:
    text = F.col("experience_level")
    return F.inline(F.array(parse_experience_years(text))), has_student_marker(
        text
    ).alias("is_student_job")


@built_once
def _normalized_columns() -> tuple[Column | str, ...]:
    return (
        F.col("source_url").alias("job_id"),
        F.col("title").alias("job_title"),
        F.col("url").alias("job_url"),
        normalize_locations(F.col("locations")).alias("locations"),
        "domains",
        "min_exp",
        "max_exp",
        "is_student_job",
        normalize_leadership(F.col("leadership_level")).alias("leadership_level"),
    )
