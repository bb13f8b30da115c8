"""Distributed SentencePiece encoding and decoding that produces the same ids as the SentencePiece library.

A corpus has far fewer distinct words than word occurrences, so lattice segmentation runs only on distinct words,
and neither the texts nor individual word occurrences are ever shuffled:

1. Each task packs its texts into blocks. A block stores its vocabulary and its dictionary-encoded texts.
2. Each block splits its vocabulary into one lookup request per hash bucket. A bucket's distinct words are segmented.
3. The responses are cogrouped with the blocks, which are bucketed on disk and need no shuffle.

A bounded number of blocks share each set of buckets, so no bucket grows with the corpus, even for frequent words.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from prefmatch.llm import packing
from prefmatch.llm.batches import (
    ROW_BYTES,
    to_list_array,
    hash_strings,
    prepare_arrow_batches,
    slice_by_bytes,
)
from prefmatch.llm.columns import all_columns, text_or_empty
from prefmatch.llm.lattice import MAX_WORD_LENGTH, segment_words
from prefmatch.llm.pieces import PieceModel
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.sources.buckets import read_bucketed, write_bucketed
from prefmatch.sources.folders import create_working_folder

# Target text size of a block, and the number of parts it is processed in.
BLOCK_BYTES = 16 * 1024 * 1024
PARTS_PER_BLOCK = 16

# Each set of BUCKETS hash buckets is shared by SHARING_TASKS tasks with up to SHARING_BLOCKS blocks each.
SHARING_TASKS = 64
SHARING_BLOCKS = 4
BUCKETS = 256

# A block is one large row, so Parquet must check the row group size after every row instead of every 100 rows.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(BLOCK_BYTES),
    "compression": "none",
}

_IDS_TYPE = pa.list_(pa.int32())
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "parts": pa.list_(pa.struct({"rows": pa.binary(), "words": pa.binary()})),
        "word_buckets": pa.binary(),
        "requests": pa.list_(pa.struct({"bucket": pa.int64(), "words": pa.binary()})),
    }
)


def encode(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``n_bytes``, the piece ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. Null text is treated as empty and has no
    ids. Duplicate rows are all encoded, other columns are preserved unless they share a name with an output column,
    and empty input gives an empty result. Runs longer than ``MAX_WORD_LENGTH`` characters with no safe split point,
    such as long horizontal rules, fall back to the library's encoder, so their ids still match.
    """
    spark = docs.sparkSession
    num_tasks = get_shuffle_task_count(docs.sparkSession)
    passthrough_cols = all_columns(docs.drop("text", "n_bytes", "ids", "round_trip"))
    passthrough = F.struct(
        *passthrough_cols,
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )
    rows = prepare_arrow_batches(
        docs.select(passthrough.alias("others"), text_or_empty().alias("text"))
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, parts in groupby(
            _iter_block_parts(batches, block_bytes), key=lambda item: item[0]
        ):
            block = _build_block(
                (part for _, part in parts),
                model,
                TaskContext.get().partitionId(),
                block_idx,
            )
            yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
            pa.default_memory_pool().release_unused()

    packed = rows.mapInArrow(pack_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    folder = f"{create_working_folder(spark, 'blocks')}/rows"
    write_bucketed(packed, folder, ["block"], num_tasks, **_WRITE_OPTIONS)
    blocks = read_bucketed(spark, folder, packed.schema, ["block"])

    requests = (
        blocks.select("block", F.inline("requests"))
        .repartition(2 * num_tasks, "bucket")
        .groupBy("bucket")
    )
    words = requests.applyInArrow(
        _deduplicate_words, "bucket long, word string"
    ).repartition(2 * num_tasks, "bucket")
    responses = requests.cogroup(
        segment_words(words, model, ["bucket"]).groupBy("bucket")
    ).applyInArrow(
        lambda requested, segmented: _lookup_piece_ids(requested, segmented, model),
        "block long, bucket long, ids binary",
    )
    schema = rows.select(
        "others",
        F.lit(None).cast("array<int>").alias("ids"),
        F.lit(True).alias("round_trip"),
    ).schema
    cogrouped = (
        blocks.drop("requests").groupBy("block").cogroup(responses.groupBy("block"))
    )
    encoded = cogrouped.applyInArrow(
        lambda block, block_responses: _encode_rows(block, block_responses, model),
        schema,
    )
    return encoded.select("others.*", "ids", "round_trip")


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Null input returns null, and an out-of-range id fails the job.

    As in the library, U+2581 decodes to a space, and characters dropped by normalisation are not recovered.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                yield model.decode(batch[row_slice])

    return decoded(ids.cast("array<int>"))


def _iter_block_parts(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition's rows into small parts and yield each part with its block index."""
    total_bytes = 0
    for batch in batches:
        for part in (
            batch[span]
            for span in slice_by_bytes(
                batch["text"], max(1, block_bytes // PARTS_PER_BLOCK)
            )
        ):
            yield total_bytes // block_bytes, part
            total_bytes += part.nbytes + ROW_BYTES * len(part)


def _build_block(
    parts: Iterable[pa.RecordBatch],
    model: PieceModel,
    partition_id: int,
    block_idx: int,
) -> dict:
    """Build a block. Word ids follow descending frequency to keep most of them small; requests use the same order."""
    part_rows, part_word_counts, encoded = [], [], []
    for part in parts:
        words, word_counts = model.split(part["text"])
        part_rows.append(
            packing.pack_rows(
                pa.record_batch(
                    {"others": part["others"], "hash": _hash_texts(part["text"])}
                )
            )
        )
        part_word_counts.append(word_counts)
        encoded.append(words.dictionary_encode())
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    vocab, part_indices = encoded[0].dictionary, [
        words.indices.to_numpy() for words in encoded
    ]

    freq_order = np.argsort(
        -sum(np.bincount(indices, minlength=len(vocab)) for indices in part_indices),
        kind="stable",
    )
    word_ids, vocab = np.argsort(freq_order).astype(np.int32), vocab.take(freq_order)
    buckets = np.concatenate(
        [hash_strings(vocab[span]) % BUCKETS for span in slice_by_bytes(vocab)] or [[]]
    )
    buckets = buckets.astype(np.uint8)
    words_by_bucket = to_list_array(
        vocab.take(np.argsort(buckets, kind="stable")), np.bincount(buckets)
    )
    first_bucket = (
        partition_id // SHARING_TASKS << 24 | block_idx // SHARING_BLOCKS
    ) * BUCKETS
    return {
        "block": partition_id << 24 | block_idx,
        "parts": [
            {
                "rows": packed_rows,
                "words": packing.pack_lists(
                    to_list_array(word_ids[indices], word_counts)
                ),
            }
            for packed_rows, indices, word_counts in zip(
                part_rows, part_indices, part_word_counts
            )
        ],
        "word_buckets": buckets.tobytes(),
        "requests": [
            {
                "bucket": first_bucket + bucket,
                "words": packing.pack_strings(bucket_words.values),
            }
            for bucket, bucket_words in enumerate(words_by_bucket)
            if len(bucket_words)
        ],
    }


def _deduplicate_words(requests: pa.Table) -> pa.Table:
    words = pa.chunked_array(map(packing.unpack_strings, requests["words"])).unique()
    words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH)).sort()
    return pa.table(
        {"bucket": pa.repeat(requests["bucket"][0], len(words)), "word": words}
    )


def _lookup_piece_ids(
    requests: pa.Table, segmented: pa.Table, model: PieceModel
) -> pa.Table:
    """Return the piece ids for each request's words, preserving their order."""
    word_lists = list(map(packing.unpack_strings, requests["words"]))
    requested = pa.concat_arrays(word_lists)
    long_words = requested.filter(
        pc.greater(pc.utf8_length(requested), MAX_WORD_LENGTH)
    ).unique()
    words = pa.concat_arrays([*segmented["word"].cast(pa.string()).chunks, long_words])
    fallback_ids = pa.array(
        [model.encode_word(word) for word in long_words.to_pylist()], _IDS_TYPE
    )
    ids = pa.concat_arrays(
        [*segmented["ids"].cast(_IDS_TYPE).chunks, fallback_ids]
    ).take(pc.index_in(requested, words))
    responses = [
        packing.pack_lists(entry.values)
        for entry in to_list_array(ids, np.array(list(map(len, word_lists))))
    ]
    return requests.select(["block", "bucket"]).append_column("ids", [responses])


def _encode_rows(block: pa.Table, responses: pa.Table, model: PieceModel) -> pa.Table:
    pa.default_memory_pool().release_unused()
    piece_ids = pa.chunked_array(
        map(packing.unpack_lists, responses.sort_by("bucket")["ids"]), _IDS_TYPE
    ).combine_chunks()
    request_order = np.argsort(
        np.frombuffer(block["word_buckets"][0].as_py(), np.uint8), kind="stable"
    )
    pieces_by_word_id = piece_ids.take(np.argsort(request_order))

    def encode_part(part: pa.StructScalar) -> pa.RecordBatch:
        rows = packing.unpack_rows(part["rows"])
        word_ids = packing.unpack_lists(part["words"])
        pieces = pieces_by_word_id.take(word_ids.flatten())
        ids = model.join_unknowns(
            pa.ListArray.from_arrays(
                pieces.offsets.take(word_ids.offsets), pieces.values
            )
        )
        round_trip = pc.equal(_hash_texts(model.decode(ids)), rows["hash"])
        return pa.record_batch(
            {"others": rows["others"], "ids": ids, "round_trip": round_trip}
        )

    return pa.Table.from_batches(map(encode_part, block["parts"][0]))


def _hash_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.large_binary()).to_pylist()),
        pa.uint64(),
    )
