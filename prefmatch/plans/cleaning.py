"""Jobs that parse raw inputs into typed tables and report data quality issues."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from prefmatch.delivery.documents import validate_profiles
from prefmatch.delivery.stores import REJECTED_PROFILES_SCHEMA
from prefmatch.matching import profiles, reposts, taxonomy
from prefmatch.plans.inputs import Inputs
from prefmatch.reports import quality
from prefmatch.sources.folders import create_working_folder
from prefmatch.sources.tables import Table


def user_preferences(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return the completed profiles as a typed table, quarantining those with invalid bounds."""
    quarantine_table = Table(
        spark,
        quarantine or create_working_folder(spark, "quarantine"),
        REJECTED_PROFILES_SCHEMA,
    )
    return validate_profiles(
        Inputs(spark, data_dir).users_raw, quarantine_table, uuid4().hex
    )


def stated_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed profiles exactly as users entered them, as used by the lenient rules."""
    return Inputs(spark, data_dir).profiles()


def rejected_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a run would quarantine: malformed documents and profiles with a non-integer bound."""
    return profiles.rejected_profiles(
        profiles.screen_profiles(Inputs(spark, data_dir).users_raw)
    )


def domain_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested catalog of job domains into an ordered lookup table."""
    return taxonomy.build_domain_taxonomy(Inputs(spark, data_dir).domain_catalog)


def normalize_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text postings into a typed table of locations, domains, years, student flag and leadership."""
    return Inputs(spark, data_dir).postings()


def parse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed value and posting count for each distinct experience string."""
    return quality.summarize_experience_parsing(Inputs(spark, data_dir).jobs_raw)


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed value and posting count for each distinct locations string."""
    return quality.summarize_location_parsing(Inputs(spark, data_dir).jobs_raw)


def resolve_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resolved domains and posting count for each distinct scope string."""
    inputs = Inputs(spark, data_dir)
    return quality.summarize_scope_parsing(inputs.jobs_raw, inputs.taxonomy())


def normalize_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct leadership string is parsed, exposing values like "None" that count as a level."""
    return quality.summarize_leadership_parsing(Inputs(spark, data_dir).jobs_raw)


def posting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical id to postings reposted under different URLs, to avoid duplicate notifications."""
    return reposts.group_reposts(Inputs(spark, data_dir).jobs_raw)


def profile_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find preferences that silently block or widen a user's strict matches."""
    inputs = Inputs(spark, data_dir)
    return quality.profile_defects(inputs.users_raw, inputs.taxonomy())


def job_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or conflicting job ids, and requirement lists that prevent a job from matching users."""
    inputs = Inputs(spark, data_dir)
    return quality.job_defects(inputs.jobs_clean, inputs.taxonomy())


def unknown_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scope strings that match no domain, with the affected postings and the nearest known domain."""
    inputs = Inputs(spark, data_dir)
    return quality.unknown_scopes(inputs.jobs_raw, inputs.taxonomy())


def unserved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested locations that no job lists, including those that differ only in spelling."""
    inputs = Inputs(spark, data_dir)
    return quality.unserved_locations(inputs.preferences(), inputs.jobs_clean)


def clean_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned jobs with the raw postings, reporting missing rows and mismatched values."""
    inputs = Inputs(spark, data_dir)
    return quality.clean_view_audit(inputs.jobs_clean, inputs.postings())
