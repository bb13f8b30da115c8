"""Parse users' JSON documents into typed preferences.

The two rule sets parse profiles differently. Strict parsing cleans values where possible and rejects profiles with
non-integer experience bounds; lenient parsing uses the preferences as provided.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import first_matching_label, null_as_false
from prefmatch.functions.json_values import JsonValue, parse_object
from prefmatch.functions.reuse import built_once
from prefmatch.operators.layout import repartition_if_small, with_columns_once
from prefmatch.vocabulary import COMPLETED

# Document validation results.
NO_DATA = "no_data"
BAD_JSON = "bad_json"
INCOMPLETE = "incomplete"
BAD_BOUND = "bad_bound"
OK = "ok"

# Schema of the document fields in use. Experience bounds are strings because users send both 3 and "3".
DOCUMENT_FIELDS = """struct<
    state: string,
    preferences: struct<
        fullName: string, status: string, degree: string, minExperience: string, maxExperience: string,
        managementInterest: string, managementLevel: array<string>, domains: array<string>, locations: array<string>
    >
>"""


def classify_documents(users_raw: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every document: the reason it is ineligible for strict matching, or ``ok``."""
    failure_conditions = {
        NO_DATA: F.isnull("data"),
        BAD_JSON: F.isnull("parsed.fields"),
        INCOMPLETE: ~_is_completed(),
        BAD_BOUND: _has_invalid_bound(),
    }
    return _with_bounds(_parse_documents(users_raw)).select(
        *users_raw.columns,
        first_matching_label(failure_conditions, OK).alias("verdict"),
    )


def user_preferences(users_raw: DataFrame) -> DataFrame:
    """Return the completed profiles, parsed for strict matching.

    Reversed experience bounds are swapped, and if either is missing both are null. Surrounding double
    quotes are stripped from the degree and the management interest.
    """
    return filter_valid_profiles(screen_profiles(users_raw))


def screen_profiles(users_raw: DataFrame) -> DataFrame:
    """Return every completed or malformed document with the ``user_preferences`` columns and validation results.

    ``bounds_swapped`` flags reversed experience bounds. If the document is not a JSON object or a bound is not an
    integer, ``rejection`` holds the reason and ``rejected_data`` the raw document; otherwise both are null.
    """
    is_malformed = F.isnotnull("data") & F.isnull("parsed.fields")
    return _with_bounds(
        _parse_documents(users_raw).filter(_is_completed() | is_malformed)
    ).select(*_validated_columns())


def filter_valid_profiles(screened: DataFrame) -> DataFrame:
    return screened.filter(F.isnull("rejection")).drop(
        "bounds_swapped", "rejection", "rejected_data"
    )


def rejected_profiles(screened: DataFrame) -> DataFrame:
    """Return the source document and rejection reason for each profile that failed strict validation."""
    rejected = screened.filter(F.isnotnull("rejection"))
    return rejected.select("user_id", "rejected_data", "rejection").toDF(
        "document_id", "data", "verdict"
    )


def stated_preferences(users_raw: DataFrame) -> DataFrame:
    """Return the completed profiles, parsed for lenient matching.

    ``min_years`` and ``max_years`` may be fractional or reversed, and are null if they can't be parsed.
    A ``management_interest`` of ``false`` or zero is treated as missing and becomes null.
    """
    return (
        _parse_documents(users_raw)
        .filter(_is_completed())
        .select(*_raw_preference_columns())
    )


def _parse_documents(users_raw: DataFrame) -> DataFrame:
    return with_columns_once(
        repartition_if_small(users_raw, "document_id"), parsed=_parsed_document()
    )


def _with_bounds(parsed: DataFrame) -> DataFrame:
    return with_columns_once(
        parsed,
        stated_min=_experience_bound("minExperience"),
        stated_max=_experience_bound("maxExperience"),
    )


@built_once
def _validated_columns() -> tuple[Column | str, ...]:
    is_swapped = F.col("stated_min") > F.col("stated_max")
    has_both_bounds = F.isnotnull(is_swapped)
    rejection = first_matching_label(
        {BAD_JSON: F.isnull("parsed.fields"), BAD_BOUND: _has_invalid_bound()}
    )
    return (
        F.col("document_id").alias("user_id"),
        _preference("status").scalar().alias("status"),
        F.when(has_both_bounds, F.least("stated_min", "stated_max")).alias(
            "min_experience"
        ),
        F.when(has_both_bounds, F.greatest("stated_min", "stated_max")).alias(
            "max_experience"
        ),
        _unquoted_preference("degree").alias("degree"),
        _unquoted_preference("managementInterest").alias("management_interest"),
        *_preference_list_columns(),
        null_as_false(is_swapped).alias("bounds_swapped"),
        rejection.alias("rejection"),
        F.when(rejection.isNotNull(), F.col("data")).alias("rejected_data"),
    )


@built_once
def _raw_preference_columns() -> tuple[Column | str, ...]:
    return (
        F.col("document_id").alias("user_id"),
        _preference("fullName").scalar().alias("full_name"),
        _preference("status").scalar().alias("status"),
        _preference("minExperience").loose_number().alias("min_years"),
        _preference("maxExperience").loose_number().alias("max_years"),
        _preference("managementInterest")
        .unless_false_or_zero()
        .alias("management_interest"),
        *_preference_list_columns(),
    )


@built_once
def _parsed_document() -> Column:
    return parse_object(F.col("data"), DOCUMENT_FIELDS)


@built_once
def _experience_bound(key: str) -> Column:
    return _preference(key).whole_number()


def _preference(key: str) -> JsonValue:
    return JsonValue("parsed", f"preferences.{key}")


def _unquoted_preference(key: str) -> Column:
    return F.btrim(_preference(key).scalar(), F.lit('"'))


def _preference_list_columns() -> list[Column | str]:
    prefix = "parsed.fields.preferences"
    return [
        F.col(f"{prefix}.managementLevel").alias("management_level"),
        f"{prefix}.domains",
        f"{prefix}.locations",
    ]


def _is_completed() -> Column:
    return F.equal_null("parsed.fields.state", F.lit(COMPLETED))


def _has_invalid_bound() -> Column:
    invalid_min = F.isnull("stated_min") & F.isnotnull(
        _preference("minExperience").scalar()
    )
    invalid_max = F.isnull("stated_max") & F.isnotnull(
        _preference("maxExperience").scalar()
    )
    return invalid_min | invalid_max
