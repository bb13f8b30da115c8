"""Test the corpus queries against brute-force reference SQL, using sample tables and edge-case rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from prefmatch.llm import queries, sql
from tests.builders import make_arrow_table
from tests.comparing import assert_same_rows, run_query
from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_rows

STATEMENTS = {
    queries.mix_sources: sql.SOURCE_TARGETS,
    queries.judge_quality: sql.TEXT_COUNTS,
    queries.archive_pages: sql.PAGE_RECORDS,
    queries.scan_licenses: sql.LICENSE_PHRASES,
    queries.group_near_duplicates: sql.WORD_PAIR_COMPONENTS,
}
QUERIES_WITHOUT_UDFS = (
    queries.mix_sources,
    queries.judge_quality,
    queries.scan_licenses,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables that cover each query's edge cases and return their directory."""
    eight_gram = "a b c d e f g h"
    texts = [
        f"{eight_gram} x {eight_gram} y\n{eight_gram}\r\n\n\n <b>#1</b>\n <b>#1</b>",
        "la " * 30,
        "MIT license, mit\nLICENSE; GNU General_Public-License apache licenses émit license İ apache",
    ]
    pages = [
        (3, "u", "é"),
        (1, None, "é"),
        (1, "v", "é"),
        (None, "u", "é"),
        (4, "u", None),
        (5, "a\r\nb", ""),
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [
                *edge_case_rows(),
                *((20 + n, text, "en", "c") for n, text in enumerate(texts)),
            ],
        ),
        "pages": (
            "page_id long, url string, html string",
            [*pages, (None, "u", "x" * 3_000_000)],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("plan", STATEMENTS)
def test_query_matches_reference_sql(spark, request, plan, data):
    data_dir = request.getfixturevalue(data)
    expected = run_query(data_dir, STATEMENTS[plan])
    actual_df = plan(spark, data_dir)
    assert_same_rows(
        actual_df.select(*actual_df.columns[: expected.num_columns]), expected
    )


def test_neighbours_have_exact_scores_and_high_recall(spark, large_dir):
    reference_rows = run_query(large_dir, sql.NEAREST_VECTORS).to_pylist()
    expected = {
        (row["query_id"], row["vec_id"]): row["score"] for row in reference_rows
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.search_neighbours(spark, large_dir).collect()
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected)
    assert len(hits) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )


@pytest.mark.parametrize("plan", QUERIES_WITHOUT_UDFS)
def test_query_runs_without_python_workers(spark, small_dir, monkeypatch, plan):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert (
        plan(spark, small_dir).toArrow().num_rows
        == queries.read_table(spark, small_dir, "documents").count()
    )
