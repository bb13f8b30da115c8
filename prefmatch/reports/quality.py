"""Data quality reports on profile and job defects that silently block or broaden matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import all_matching_labels, null_as_false
from prefmatch.functions.lists import is_empty, sorted_distinct
from prefmatch.functions.text import slug
from prefmatch.matching.postings import (
    normalize_leadership,
    normalize_locations,
    with_experience_years,
    resolve_domains,
    parse_scopes,
)
from prefmatch.matching.profiles import screen_profiles
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.operators.joins import lookup
from prefmatch.operators.layout import with_columns_once
from prefmatch.operators.totals import sum_by_keys
from prefmatch.vocabulary import (
    EXPERIENCED,
    MANAGEMENT_INTERESTS,
    MANAGEMENT_ONLY,
    REMOTE,
    STATUSES,
    STUDENT,
)

# Maximum edit distance between a scope and a suggested domain title.
MAX_SUGGESTION_DISTANCE = 3


def profile_defects(users_raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return one row per defect in each profile that passes screening. Profiles without defects are omitted."""
    status = F.col("status")
    interest = F.col("management_interest")
    is_experienced = status == EXPERIENCED
    defects = {
        "unknown_status": ~null_as_false(status.isin(*STATUSES)),
        "no_degree": (status == STUDENT) & F.isnull("degree"),
        "open_bounds": is_experienced & F.isnull("min_experience"),
        "swapped_bounds": F.col("bounds_swapped"),
        "no_locations": is_empty(F.col("locations")),
        "unknown_domain": _has_unknown_domain(),
        "no_levels": is_experienced
        & (interest == MANAGEMENT_ONLY)
        & is_empty(F.col("management_level")),
        "unknown_interest": is_experienced
        & ~null_as_false(interest.isin(*MANAGEMENT_INTERESTS)),
    }
    profiles = taxonomy.with_categories(
        screen_profiles(users_raw).filter(F.isnull("rejection")),
        "domains",
        "categories",
    )
    return profiles.select(
        "user_id", F.explode(all_matching_labels(defects)).alias("defect")
    )


def job_defects(jobs_clean: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return one row per job ID and defect, with the number of affected rows."""

    def has_no_value(column: str) -> Column:
        return is_empty(F.array_compact(column))

    row_defects = {
        "no_id": F.isnull("job_id"),
        "no_levels": has_no_value("experience_levels"),
        "no_locations": has_no_value("locations"),
        "no_domains": has_no_value("domains"),
        "no_degrees": F.col("is_student_job") & has_no_value("required_degrees"),
        "unknown_domain": _has_unknown_domain(),
    }
    jobs = taxonomy.with_categories(jobs_clean, "domains", "categories")
    listings = jobs.groupBy("job_id", "job_title", "job_url").agg(
        F.count("*").alias("listing_rows"),
        *(F.count_if(condition).alias(name) for name, condition in row_defects.items()),
    )
    conflict_count = F.when(
        F.isnotnull("job_id") & (F.count("*") > 1), F.sum("listing_rows")
    )
    totals = (F.sum(name).alias(name) for name in row_defects)
    per_job = listings.groupBy("job_id").agg(conflict_count.alias("conflict"), *totals)
    return per_job.unpivot("job_id", None, "defect", "job_rows").filter(
        F.col("job_rows") > 0
    )


def summarize_experience_parsing(jobs_raw: DataFrame) -> DataFrame:
    """Return each distinct experience string with its posting count and parsed years."""
    return with_experience_years(_count_postings_by(jobs_raw, "experience_level"))


def summarize_location_parsing(jobs_raw: DataFrame) -> DataFrame:
    """Return each distinct locations string with its posting count and slugs."""
    return _count_postings_by(jobs_raw, "locations").withColumn(
        "slugs", normalize_locations(F.col("locations"))
    )


def summarize_scope_parsing(jobs_raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each distinct scope string with its posting count and resolved domains."""
    return resolve_domains(_count_postings_by(jobs_raw, "job_scope"), taxonomy)


def summarize_leadership_parsing(jobs_raw: DataFrame) -> DataFrame:
    """Return each distinct leadership string with its posting count and slug."""
    level = normalize_leadership(F.col("leadership_level"))
    return _count_postings_by(jobs_raw, "leadership_level").withColumn("slug", level)


def unknown_scopes(jobs_raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return scopes that fail the domain lookup, with the affected posting count and the nearest known domain.

    A posting with no resolved domain is ``unrestricted``: the lenient rules treat its domains as a wildcard.
    """
    parsed = with_columns_once(
        _count_postings_by(jobs_raw, "job_scope"),
        pieces=F.array_distinct(parse_scopes(F.col("job_scope"))),
    )
    unresolved = F.filter(
        F.arrays_zip("pieces", "domains"), lambda entry: entry["domains"].isNull()
    )["pieces"]
    parsed = with_columns_once(
        taxonomy.with_domains(parsed, "pieces", "domains"), unknown=unresolved
    )
    unrestricted_count = F.when(
        F.size("unknown") == F.size("pieces"), F.col("postings")
    ).otherwise(0)
    scopes = parsed.select(
        F.explode("unknown").alias("scope"),
        "postings",
        unrestricted_count.alias("unrestricted_postings"),
    ).filter(F.col("scope") != "")
    suggestions = taxonomy.with_nearest(
        sum_by_keys(["scope"], scopes), MAX_SUGGESTION_DISTANCE
    )
    return suggestions.select(
        *scopes.columns,
        F.col("nearest.domain_id").alias("suggested_id"),
        "nearest.distance",
    )


def unserved_locations(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Return user locations that no job lists, suggesting the normalized spelling where it would match."""
    demand = (
        _explode_locations(preferences)
        .groupBy("location")
        .agg(F.count("*").alias("users"))
    )
    job_locations = _explode_locations(jobs_clean).distinct()
    unmatched = demand.filter(F.col("location") != REMOTE).join(
        job_locations, "location", "left_anti"
    )
    slugs = job_locations.select(
        F.col("location").alias("slug"), F.lit(True).alias("is_served")
    )
    suggestion = F.when(F.col("is_served") | (F.col("slug") == REMOTE), F.col("slug"))
    normalized = lookup(
        unmatched.withColumn("slug", slug(F.col("location"))), slugs, ["slug"]
    )
    return normalized.select("location", "users", suggestion.alias("suggested"))


def clean_view_audit(jobs_clean: DataFrame, postings: DataFrame) -> DataFrame:
    """Reconcile cleaned and raw jobs by URL, returning row counts and whether their attributes agree.

    Rows are exploded into individual attribute values that are compared separately, which avoids collecting
    all of a URL's locations into one set.
    """
    attributes = sum_by_keys(
        ["job_url", "field", "value"],
        _explode_job_attributes(jobs_clean, "clean_rows"),
        _explode_job_attributes(postings, "raw_rows"),
    )
    field = F.col("field")
    value_in_both = F.least("clean_rows", "raw_rows") > 0
    url_in_both = F.bool_or((field == "row") & value_in_both)
    return attributes.groupBy("job_url").agg(
        *(
            F.sum(F.when(field == "row", F.col(count_col))).alias(count_col)
            for count_col in ("clean_rows", "raw_rows")
        ),
        *(
            F.when(url_in_both, F.bool_and((field != name) | value_in_both)).alias(
                f"same_{name}"
            )
            for name in ("locations", "domains", "student")
        ),
    )


def _explode_job_attributes(jobs: DataFrame, count_col: str) -> DataFrame:
    """Explode jobs into field-value rows by URL: a row marker, each location, each domain and the student flag."""
    attributes = {
        "row": F.array(F.lit("yes")),
        "locations": F.col("locations"),
        "domains": F.col("domains"),
        "student": F.array(F.when(F.col("is_student_job"), "yes")),
    }
    fields = F.array(
        *(
            F.struct(F.lit(name).alias("field"), values.alias("values"))
            for name, values in attributes.items()
        )
    )
    return (
        jobs.filter(F.col("job_url") != "")
        .select("job_url", F.inline(fields))
        .select(
            "job_url",
            "field",
            F.explode("values").alias("value"),
            F.lit(1).alias(count_col),
        )
        .filter(F.col("value") != "")
    )


def _has_unknown_domain() -> Column:
    return F.array_size(F.array_compact("domains")) > F.array_size(
        F.array_compact("categories")
    )


def _count_postings_by(jobs_raw: DataFrame, column: str) -> DataFrame:
    return jobs_raw.groupBy(column).agg(F.count("*").alias("postings"))


def _explode_locations(df: DataFrame) -> DataFrame:
    return df.select(F.explode(sorted_distinct(F.col("locations"))).alias("location"))
