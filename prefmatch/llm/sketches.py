"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

In each round, every shingle is hashed to a bin and a value. Each bin keeps the minimum value from the earliest
round that hit it. A large set fills all bins in a round or two, so a sketch costs about one hash per shingle
instead of one per shingle and bin. After as many rounds as there are bins, each further round assigns all shingles to
one bin, so even a single shingle fills the sketch. The probability that two sketches match in a bin equals their sets'
Jaccard similarity, and the number of matching bins is as concentrated as with independent MinHashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prefmatch.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max

# The round index is stored in a value's high bits, so values from earlier rounds always compare lower.
_ROUND_BITS = 14


class ShingleSets(NamedTuple):
    """Each text's distinct shingles, flattened. ``ids`` are collision-free within the batch; ``hashes`` are global."""

    sizes: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build ASCII-lowercased shingles of ``width`` words. Shorter texts yield one shingle; blank texts yield none."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.rows, minlength=len(texts))
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    text_offsets = lengths_to_offsets(word_counts)
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    ends = text_offsets[1:][row_indices]

    pad_id = len(words.vocabulary)
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
    ids = words.ids[starts].astype(np.int64)
    hashes = word_hashes[ids]
    for offset in range(1, width):
        next_word_ids = np.where(
            starts + offset < ends, words.ids.take(starts + offset, mode="clip"), pad_id
        )
        ids = (
            pa.array(ids * (pad_id + 1) + next_word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        hashes = mix64(hashes) + word_hashes[next_word_ids]

    hash_by_id = np.zeros(ids.max(initial=0) + 1, np.uint64)
    hash_by_id[ids] = hashes
    packed_keys = np.sort(row_indices << 32 | ids)
    packed_keys = packed_keys[run_starts(packed_keys)]
    ids = packed_keys & 0xFFFFFFFF
    return ShingleSets(
        np.bincount(packed_keys >> 32, minlength=len(texts)), ids, hash_by_id[ids]
    )


def compute_similarity_sketches(shingles: ShingleSets, num_bins: int) -> np.ndarray:
    """Return one sketch of ``num_bins`` values per set. Only sketches of empty sets contain ``EMPTY_BIN``."""
    sketches = np.full((len(shingles.sizes), num_bins), EMPTY_BIN)
    unfilled = np.flatnonzero(shingles.sizes)
    hashes = shingles.hashes
    for round_idx, seed in enumerate(mix64(np.arange(2 * num_bins))):
        if not len(unfilled):
            break
        mixed = mix64(hashes ^ seed)
        bins = (
            ((mixed & 0xFFFFFFFF) * num_bins >> 32).astype(np.intp)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = np.uint64(round_idx << (64 - _ROUND_BITS)) | mixed >> _ROUND_BITS
        np.minimum.at(
            sketches.ravel(),
            np.repeat(unfilled * num_bins, shingles.sizes[unfilled]) + bins,
            values,
        )
        has_empty_bins = sketches[unfilled].max(axis=1) == EMPTY_BIN
        unfilled, hashes = (
            unfilled[has_empty_bins],
            hashes[np.repeat(has_empty_bins, shingles.sizes[unfilled])],
        )
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band. Two sketches share a key if they match in all of the band's bins."""
    bin_hashes = mix64(sketches ^ mix64(np.arange(sketches.shape[1])))
    return bin_hashes.reshape(len(sketches), num_bands, -1).sum(axis=2).view(np.int64)
