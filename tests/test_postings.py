"""Tests for parsing and normalizing the free-text fields of job postings."""

import pytest
from pyspark.sql import functions as F

from prefmatch.matching import taxonomy as taxonomy_module
from prefmatch.matching.postings import normalize_jobs
from prefmatch.matching.reposts import group_reposts
from prefmatch.matching.taxonomy import Taxonomy, build_domain_taxonomy
from prefmatch.plans import sql
from prefmatch.plans.index import PLANS
from prefmatch.reports.quality import unknown_scopes
from prefmatch.sources import schemas
from prefmatch.sources.default_catalog import default_catalog
from tests.builders import make_df, posting
from tests.comparing import assert_same_rows, run_query


@pytest.fixture(scope="module")
def normalized(spark):
    taxonomy = Taxonomy.load(default_catalog(spark))
    return lambda **fields: normalize_jobs(
        make_df(spark, schemas.JOBS_RAW, [posting(**fields)]), taxonomy
    ).first()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("3-5 years", (3, 5, False)),
        ("3 - 5", (3, 5, False)),
        ("3\u00a0-\u20035", (3, 5, False)),
        ("5-3", (5, 3, False)),
        ("7+ or 2-4", (2, 4, False)),
        ("2024-2025", (2024, 2025, False)),
        ("10+", (10, 99, False)),
        ("2.5+", (5, 99, False)),
        ("5 +", (5, 5, False)),
        ("0", (0, 0, False)),
        ("1.5 years", (1, 1, False)),
        ("3\u20135", (3, 3, False)),
        ("é3", (3, 3, False)),
        ("\u0663 years", (0, 99, False)),
        ("10 years", (0, 99, False)),
        ("3years", (0, 99, False)),
        ("0" * 30 + "2-" + "9" * 30, (2, 2**63 - 1, False)),
        ("B.Sc student", (0, 99, True)),
        ("M.Sc, 0-1", (0, 1, True)),
        ("b.sc or BxSc", (0, 99, False)),
        ("", (0, 99, False)),
        (None, (0, 99, False)),
    ],
)
def test_parses_experience_text(normalized, text, expected):
    job = normalized(experience_level=text)
    assert (job.min_exp, job.max_exp, job.is_student_job) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" New  York ,Remote", ["new_york", "remote"]),
        ("\ufeffSÃO \tTomé ", ["são_tomé"]),
        ("A,,a,", ["a", "", "a", ""]),
        ("zero\u200bwidth\x85", ["zero\u200bwidth\x85"]),
        (" ", [""]),
        ("", []),
        (None, []),
    ],
)
def test_normalizes_locations(normalized, text, expected):
    assert normalized(locations=text).locations == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("qa, Astrology, UX/UI DESIGN, QA", ["qa", "ux_ui_design", "qa"]),
        ("data_science,HR/People", []),
        (None, []),
    ],
)
def test_scopes_are_looked_up_by_title(normalized, text, expected):
    assert normalized(job_scope=text).domains == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Team Lead, Director", "team_lead,_director"),
        (" ", ""),
        ("", None),
        (None, None),
    ],
)
def test_normalizes_leadership_level_to_single_slug(normalized, text, expected):
    assert normalized(leadership_level=text).leadership_level == expected


def test_parses_long_text_without_truncation_or_regex_backtracking(normalized):
    job = normalized(
        experience_level="1" * 500_000 + " " * 500_000 + "x 2-4",
        locations="a" + " " * 500_000 + "b ",
    )
    assert (job.min_exp, job.max_exp, job.locations) == (2, 4, ["a_b"])


def test_domain_ordinals_follow_default_catalog_order(spark):
    domain_ids = [
        row.domain_id
        for row in build_domain_taxonomy(default_catalog(spark))
        .orderBy("ordinal")
        .collect()
    ]
    assert len(domain_ids) == 34
    assert (domain_ids[0], domain_ids[12], domain_ids[-1]) == (
        "software",
        "research",
        "visual_creative_design",
    )


def test_supports_large_catalog(spark):
    entries = [{"id": f"d{i}", "title": f"Trade {i % 5999}"} for i in range(6000)]
    taxonomy = Taxonomy.load(
        make_df(spark, schemas.DOMAIN_CATALOG, [(1, "All", entries)])
    )
    postings_df = make_df(
        spark,
        schemas.JOBS_RAW,
        [posting(job_scope="trade 5998, Trades 777x, TRADE 0, Trade 5998")],
    )
    assert normalize_jobs(postings_df, taxonomy).first().domains == [
        "d5998",
        "d0",
        "d5998",
    ]
    assert unknown_scopes(postings_df, taxonomy).collect() == [
        ("trades 777x", 1, 0, "d777", 2)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "normalize_jobs",
        "resolve_domains",
        "unknown_scopes",
        "profile_defects",
        "job_defects",
        "due_by_category",
    ],
)
def test_joined_catalog_returns_same_rows_as_inlined_catalog(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(taxonomy_module, "INLINED_ENTRIES", 0)
    assert_same_rows(
        PLANS[name](spark, awkward_dir),
        run_query(awkward_dir, sql.load_statement(name)),
    )


def test_long_repost_chain_forms_single_group(spark):
    reposts = [
        posting(f"p{i:04}", url=f"u{i + offset}")
        for i in range(500)
        for offset in (0, 1)
    ]
    groups_df = group_reposts(make_df(spark, schemas.JOBS_RAW, reposts))
    assert groups_df.groupBy("group_id", "group_size").agg(F.count("*")).collect() == [
        ("p0000", 500, 500)
    ]
