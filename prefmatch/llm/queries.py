"""Corpus queries. Each takes a SparkSession and a data folder, and applies an operator to the folder's tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefmatch.llm import (
    languages,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    toxicity,
)
from prefmatch.llm.archive import Archive
from prefmatch.llm.columns import text_or_empty
from prefmatch.llm.pieces import load_model
from prefmatch.llm.tokenizing import encode
from prefmatch.operators.joins import lookup
from prefmatch.sources.folders import materialize, create_working_folder

# Fixed crawl timestamp, because the pages table has no timestamp column.
CRAWL_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in the given holdout fold, based on the CRC32 of ``doc_id``. False for null ids."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds, F.lit(fold)
    )


def train_language_model(docs: DataFrame) -> languages.LanguageModel:
    """Train the language identifier on two thirds of the documents, holding out the rest for evaluation."""
    return languages.fit_language_model(docs.filter(~in_fold(1, 3)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    return toxicity.fit_toxicity_model(docs, labels.filter(~in_fold(2, 4)))


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with round-robin source weights 1, 2 and 3, and at most three copies per document."""
    return mixing.plan_mix(docs, mixing.round_robin_weights(1, 2, 3))


def with_piece_ids(docs: DataFrame) -> DataFrame:
    """Replace the text with its piece ``ids``, the piece count and a round-trip decoding flag."""
    return encode(docs, load_model()).withColumn(
        "n_pieces", F.size("ids").cast("bigint")
    )


def write_document_shards(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the documents as shards of bounded size."""
    return sharding.write_shards(read_table(spark, folder, "documents"), output)


def write_page_archive(spark: SparkSession, folder: str, output: str) -> Archive:
    """Write the pages to a content-addressed WARC archive."""
    archive = Archive(spark, output)
    archive.write_pages(read_table(spark, folder, "pages"), CRAWL_TIME)
    return archive


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words and copies of each document included in the mix."""
    return plan_source_mix(read_table(spark, folder, "documents")).decisions()


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter decision."""
    return quality.judge_quality(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "probability",
            F.array_join("objections", ",").alias("objections"),
        ),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards, then read back each document's byte size, shard and total shard size."""
    shards = write_document_shards(
        spark, folder, f"{create_working_folder(spark, 'shards')}/rows"
    )
    text_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("bytes")
    assignments = materialize(shards.select("doc_id", text_bytes, "shard"), "placed")
    return lookup(
        assignments,
        assignments.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")),
        ["shard"],
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted, "evidence"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a content-addressed WARC archive and return a page index of its reconstructed records."""
    return write_page_archive(
        spark, folder, create_working_folder(spark, "archive")
    ).page_index()


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).documents


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids with a round-trip decoding check."""
    return with_piece_ids(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's dominant language and the proportion of each detected language."""
    docs = read_table(spark, folder, "documents")
    predictions = languages.identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "lang_pred", "score", "languages"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using word bigram shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.find_near_duplicates(
        read_table(spark, folder, "documents"), config
    )


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
