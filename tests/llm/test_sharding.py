"""Test sharding by extendible hashing against a recursive pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prefmatch.llm import queries
from prefmatch.llm.sharding import assign_shards, key_hash, lookup_by_key, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents
from tests.plans import find_plan_nodes

LIMIT = 1000


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    return documents(
        spark, [(n, "é" * rng.choice([0, 5, 20, 20, 50, 450])) for n in range(600)]
    )


def split(entries: list[tuple[int, str, int]], prefix: str = "") -> dict[int, str]:
    if sum(size for *_, size in entries) <= LIMIT:
        return {doc_id: f"h{prefix}" for doc_id, *_ in entries}
    zeros, ones = (
        split(
            [entry for entry in entries if entry[1][len(prefix)] == bit], prefix + bit
        )
        for bit in "01"
    )
    return zeros | ones


@pytest.mark.parametrize("shuffled", [False, True])
def test_splits_only_oversized_buckets(docs, request, shuffled):
    if shuffled:
        request.getfixturevalue("without_broadcasts")
    hash_bits = F.substr(F.bin(key_hash(F.col("doc_id"))), F.lit(2))
    expected = split(docs.select("doc_id", hash_bits, F.octet_length("text")).collect())
    assert len(set(map(len, expected.values()))) > 5
    assert sorted(
        assign_shards(docs, LIMIT).select("doc_id", "shard").collect()
    ) == sorted(expected.items())


def test_rows_keep_their_shard_prefix_as_corpus_grows(docs):
    before, after = (
        dict(assign_shards(df, 10 * LIMIT).select("doc_id", "shard").collect())
        for df in (docs.filter("doc_id < 300"), docs)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_hot_key_overflows_and_only_single_row_shards_exceed_limit(odd_docs, tmp_path):
    hot_key_df = odd_docs.filter("doc_id = 4").withColumn(
        "size", F.explode(F.array_repeat("size", 20))
    )
    docs = odd_docs.union(hot_key_df)
    sharded_df = write_shards(docs, f"{tmp_path}/shards", LIMIT)
    assert_same_rows(sharded_df.drop("shard"), docs.drop("shard"))
    sizes_by_shard = defaultdict(list)
    for shard, size in sharded_df.select(
        "shard", F.zeroifnull(F.octet_length("text"))
    ).collect():
        sizes_by_shard[shard].append(size)
    assert all(
        sum(sizes) <= LIMIT or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/shard=h*/*.parquet"))) == len(sizes_by_shard)


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert write_shards(no_docs, f"{tmp_path}/shards").collect() == []


def test_sharding_preserves_all_sample_documents(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    expected_df = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("bytes")
    )
    assert_same_rows(
        queries.shard_documents(spark, small_dir).select("doc_id", "bytes"), expected_df
    )


def test_lookup_by_key_prunes_partitions(spark, tmp_path):
    docs = documents(spark, [(n, "ten bytes.") for n in [*range(100), *[None] * 25]])
    sharded_df = write_shards(docs, f"{tmp_path}/shards", limit_bytes=100)
    for key, n_rows, n_files in ((7, 1, 1), (None, 25, 3)):
        result_df = lookup_by_key(sharded_df, key)
        assert [row.doc_id for row in result_df.collect()] == [key] * n_rows
        assert [
            scan.selectedPartitions().totalNumberOfFiles()
            for scan in find_plan_nodes(result_df, "Scan")
        ] == [n_files]
