"""Vectorized processing of Arrow text batches within a task, in bounded slices and without per-word Python loops."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.llm.columns import text_or_empty
from prefmatch.operators.layout import repartition_if_small

# Target slice size, and a fixed per-row overhead that caps the row count when texts are very short.
SLICE_BYTES = 1024 * 1024
ROW_BYTES = 256

# Spark's default is eight times larger, and each task holds several copies of a batch off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * SLICE_BYTES


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a text batch in their original order, with each word's vocabulary id and source row."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def prepare_arrow_batches(texts: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores and set a small Arrow batch size unless one is already configured."""
    if texts.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        texts.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return repartition_if_small(texts)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of texts or id lists, each at most ``max_bytes`` plus one row. Rows are never split."""
    is_list = pa.types.is_list(values.type)
    lengths = (
        pc.multiply(values.value_lengths().cast(pa.int64()), 4)
        if is_list
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    for start, stop in pairwise([*starts.tolist(), len(values)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], dict], fields_ddl: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Compute a struct from the ``text`` column. ``func`` takes a slice of texts and returns one array per field."""

    @F.arrow_udf(f"struct<{fields_ddl}>")
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, max_bytes):
                yield pa.record_batch(func(texts[row_slice])).to_struct_array()

    return process_batches(text_or_empty())


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    rows = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy()
    )


def split_letter_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into lowercase sequences of Unicode letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\s]+", " ")
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the byte length of each."""
    _, offsets_buffer, data_buffer = strings.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    content, lengths = string_bytes(strings)
    positions = concat_ranges(np.ones_like(lengths), lengths)
    return mix64(run_sums(mix64(positions << 8 | content), lengths))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the last axis. A run of length 0 sums to 0."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    is_non_empty = lengths > 0
    sums[..., is_non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_non_empty], axis=-1
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
