"""Tests for loading files exported by external systems. The malformed records are synthetic."""

import csv
import json

import pytest
from pyspark.errors import AnalysisException

from prefmatch.sources import loaders, schemas
from tests.builders import make_df, job, posting, profile
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def load_lines(spark, tmp_path):
    def write_and_load(loader, *records: dict | str) -> loaders.LoadResult:
        lines = (
            (
                record
                if isinstance(record, str)
                else json.dumps(record, ensure_ascii=False)
            )
            for record in records
        )
        (tmp_path / "export.jsonl").write_text("\n".join(lines), encoding="utf-8")
        return loader(spark, f"{tmp_path}/export.jsonl", f"{tmp_path}/loaded")

    return write_and_load


def test_every_user_document_is_accepted_or_quarantined(load_lines):
    documents = {
        "ok": profile(),
        "new": profile("onboarding"),
        "none": None,
        "blank": "",
        None: profile(),
    }
    records = [
        {"document_id": document_id, "data": data}
        for document_id, data in documents.items()
    ]
    result = load_lines(loaders.load_user_export, *records, '{"document_id": "cut')
    assert rows(result.accepted) == {
        ("ok", profile(), "ok"): 1,
        ("new", profile("onboarding"), "incomplete"): 1,
    }
    assert rows(
        result.quarantined.select("document_id", "data", "verdict", "unread_text")
    ) == {
        ("none", None, "no_data", None): 1,
        ("blank", "", "bad_json", None): 1,
        (None, profile(), "no_id", None): 1,
        (None, None, "unreadable", '{"document_id": "cut'): 1,
    }


def test_job_loader_preserves_arrays_and_quarantines_corrupt_lines_as_text(
    spark, load_lines
):
    valid = [
        job("007", job_title="two\nlines ", locations=["b", None, "b"], domains=[]),
        job("8"),
        job("8"),
    ]
    corrupt = [
        "not json",
        '{"job_id": "9", "experience_levels": "many"}',
        json.dumps(job("10")) + json.dumps(job("11")),
    ]
    result = load_lines(loaders.load_clean_jobs, *valid, job(None), *corrupt)
    assert_same_rows(
        result.accepted.drop("verdict"), make_df(spark, schemas.JOBS_CLEAN, valid)
    )
    expected = {("no_id", None): 1} | {("unreadable", line): 1 for line in corrupt}
    assert rows(result.quarantined.select("verdict", "unread_text")) == expected


def test_load_fails_if_target_exists(load_lines):
    load_lines(loaders.load_clean_jobs, job())
    with pytest.raises(AnalysisException, match="already exists"):
        load_lines(loaders.load_clean_jobs, job())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_text(spark, tmp_path, quoting, line_end):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        '",',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " padded\t",
        " ",
    ]
    texts += ["None", "N/A", "3", "#remark", "São \U0001f600", "\ufeffx", "source_url"]
    postings = [
        dict.fromkeys(schemas.JOBS_RAW.names, text) for text in [*texts, None]
    ] + [posting()] * 2
    with open(tmp_path / "postings.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file, schemas.JOBS_RAW.names, quoting=quoting, lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(postings)
        file.write(f"too,short{line_end}")
    result = loaders.load_raw_jobs_csv(
        spark, f"{tmp_path}/postings.csv", f"{tmp_path}/loaded"
    )
    assert_same_rows(
        result.accepted.drop("verdict"), make_df(spark, schemas.JOBS_RAW, postings)
    )
    assert result.quarantined.select("source_url", "verdict").collect() == [
        ("too", "unreadable")
    ]


def test_loads_csv_files_with_different_line_endings(spark, tmp_path):
    (tmp_path / "in").mkdir()
    postings = [posting(title="a\r\nb"), posting(leadership_level="c\nd")]
    for name, line_end in (
        ("a.csv", "\n"),
        ("b [1] 100%.csv", "\r\n"),
        ("c.csv", "\n"),
    ):
        with open(tmp_path / "in" / name, "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(
                file, schemas.JOBS_RAW.names, lineterminator=line_end
            )
            writer.writeheader()
            writer.writerows(postings)
    result = loaders.load_raw_jobs_csv(spark, f"{tmp_path}/in", f"{tmp_path}/loaded")
    assert_same_rows(
        result.accepted.drop("verdict"), make_df(spark, schemas.JOBS_RAW, postings * 3)
    )


def test_large_document_is_loaded_unchanged(load_lines):
    large_document = json.dumps(json.loads(profile()) | {"bio": "x" * 21_000_000})
    result = load_lines(
        loaders.load_user_export, {"document_id": "u", "data": large_document}
    )
    assert rows(result.accepted) == {("u", large_document, "ok"): 1}
