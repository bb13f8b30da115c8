"""Tests that the CLI writes each job's result to the output path without overwriting existing data."""

import pytest
from pyspark.errors import AnalysisException

from prefmatch.llm import __main__ as command_line
from prefmatch.llm import queries
from prefmatch.llm.archive import Archive
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)

    def run_job(job: str) -> str:
        command_line.main([job, small_dir, f"{tmp_path}/output"])
        return f"{tmp_path}/output"

    return run_job


def test_writes_result_and_raises_if_output_exists(spark, small_dir, run):
    assert_same_rows(
        spark.read.parquet(run("judge_quality")),
        queries.judge_quality(spark, small_dir),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("judge_quality")


def test_shards_contain_all_documents(spark, small_dir, run):
    shards = spark.read.parquet(run("write_document_shards"))
    assert_same_rows(
        shards.drop("shard"), queries.read_table(spark, small_dir, "documents")
    )


def test_archive_contains_one_record_per_page(spark, small_dir, run):
    archive = Archive(spark, run("write_page_archive"))
    assert (
        archive.records().count()
        == queries.read_table(spark, small_dir, "pages").count()
    )
