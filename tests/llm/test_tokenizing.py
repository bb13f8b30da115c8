"""Test token IDs against the SentencePiece library and verify lossless round trips."""

import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from prefmatch.llm import queries
from prefmatch.llm.lattice import MAX_WORD_LENGTH, segment_words
from prefmatch.llm.pieces import load_model
from prefmatch.llm.tokenizing import decode, encode
from tests.builders import make_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """Build a synthetic unigram model that has no byte fallback and removes extra spaces."""
    rng, proto = random.Random(1), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.name = "identity"
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    vocab = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 5)))
        for _ in range(150)
    }
    for piece in sorted(vocab | {"▁", "a", "b", "c"}):
        proto.pieces.add(piece=piece, score=-rng.randrange(256, 4096) / 256)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return load_model(str(path))


def assert_token_ids_match_library(spark, model, texts: list[str], **options) -> list:
    processor = SentencePieceProcessor(model_proto=model.proto)
    encoded = (
        encode(make_df(spark, "n int, text string", enumerate(texts)), model, **options)
        .orderBy("n")
        .collect()
    )
    assert [row.ids for row in encoded] == processor.encode(texts)
    assert [row.round_trip for row in encoded] == [
        processor.decode(row.ids) == texts[row.n] for row in encoded
    ]
    return encoded


def test_bpe_ids_match_sentencepiece_on_edge_cases_across_blocks(spark, model):
    rng = random.Random(2)
    pieces = model.pieces["piece"].to_pylist()
    runs = [
        char * count + suffix
        for char in " a=.\t"
        for count in range(MAX_WORD_LENGTH + 5)
        for suffix in ("", "x")
    ]
    joined_pieces = [
        "".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    letters = [
        "".join(rng.choices("aelnrst  ", k=rng.randint(1, 200))) for _ in range(500)
    ]
    special = [
        "<s> <unk> <0x41>",
        "a▁b",
        "\x00\r\n",
        "\U0001f600\U0001f9ec ꙮ中文",
        "é",
        "�",
        "ab" * 5000,
    ]
    encoded = assert_token_ids_match_library(
        spark, model, runs + joined_pieces + letters + special, block_bytes=20_000
    )
    assert sum(not row.round_trip for row in encoded) == 1


def test_unigram_ids_match_sentencepiece(spark, unigram_model):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaabbbccc ?é", k=rng.randint(0, 60))) for _ in range(500)
    ]
    assert_token_ids_match_library(
        spark, unigram_model, [*texts, "??", "?", "abc" * 100]
    )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model):
    rng = random.Random(4)
    processor = SentencePieceProcessor(model_proto=model.proto)
    sequences = [
        [rng.randrange(3, rng.choice([300, 32_000])) for _ in range(rng.randint(0, 9))]
        for _ in range(300)
    ]
    sequences += [[1, 264, 2], [0, 264]]
    ids_df = make_df(spark, "n int, ids array<int>", enumerate([*sequences, None]))
    texts = [
        row[0]
        for row in ids_df.orderBy("n").select(decode(F.col("ids"), model)).collect()
    ]
    assert texts == [*map(processor.decode, sequences), None]


def test_round_trip_preserves_edge_case_rows_and_columns(odd_docs, model):
    encoded_df = encode(odd_docs, model)
    decoded_df = encoded_df.withColumn("text", decode(F.col("ids"), model)).filter(
        "round_trip"
    )
    expected_df = odd_docs.withColumn("text", F.coalesce("text", F.lit(""))).drop("ids")
    assert_same_rows(
        decoded_df.select(*(f"`{name}`" for name in expected_df.columns)), expected_df
    )


def test_encode_handles_empty_input_and_null_text(spark, no_docs, model):
    assert encode(no_docs, model).collect() == []
    assert encode(make_df(spark, "text string", [(None,)]), model).collect() == [
        (0, [], True)
    ]


def test_lattice_uses_broadcast_hash_join_without_shuffling_edges(spark, model, capsys):
    words_df = make_df(spark, "word string", [(" lattice",)]).repartition(2, "word")
    segment_words(words_df, model).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert "Python" not in plan


def test_sample_document_tokens_match_sentencepiece(spark, small_dir, model):
    processor = SentencePieceProcessor(model_proto=model.proto)
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encoded = queries.encode_pieces(spark, small_dir).collect()
    assert {row.doc_id: row.ids for row in encoded} == {
        key: processor.encode(text) for key, text in texts.items()
    }
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in encoded)
