"""Test that each pipeline stage applies to the previous stage's output. Texts and insults are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from prefmatch.llm.pieces import load_model
from prefmatch.llm.tokenizing import decode
from prefmatch.sources.folders import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, 200) + " grax zonk" * (n % 10 == 0) for n in range(200)]
    texts += [None, "12 34", texts[1], f"{texts[2]} kato"]
    docs = documents(
        spark, [(n, text, "ka", "ab"[n % 2]) for n, text in enumerate(texts)]
    )
    make_df(
        spark, LABEL_SCHEMA, [(n, int(n % 10 == 0)) for n in range(150)]
    ).write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in results]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        {200, 201},
        {*range(0, 200, 10)},
        {202, 203},
    ]

    deduplicated_df, mixed_df, encoded_df = results[3:]
    assert rows(mixed_df).keys() <= rows(deduplicated_df).keys()
    assert rows(mixed_df.select("source")) == {("a",): 60, ("b",): 120}
    assert_same_rows(
        encoded_df.withColumn("text", decode(F.col("ids"), load_model())).select(
            *docs.columns
        ),
        mixed_df,
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, request, tmp_path, table
):
    docs = request.getfixturevalue(table)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABEL_SCHEMA, [(None, 1), (4, None), (5, 0), (5, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    round_trip_flags = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("round_trip")
        .distinct()
        .collect()
    )
    assert round_trip_flags == [(True,)] * (not docs.isEmpty())
