"""Convert raw documents to training tokens: filter by language and toxicity, deduplicate, mix and encode.

Each stage consumes the previous stage's output. Intermediate results are materialized as Parquet in the shared
checkpoint directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from prefmatch.llm import languages, near_duplicates, queries, toxicity
from prefmatch.sources.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in languages the model was trained on. Drop null text and text with no letters."""
    return languages.filter_by_language(docs, queries.train_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic training labels, keep all documents."""
    return toxicity.drop_toxic(
        docs,
        queries.train_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest ID in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to reach the target source weights."""
    return queries.plan_source_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of every row, including upsampled copies, with its SentencePiece token IDs."""
    return queries.with_piece_ids(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The table may be empty."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
