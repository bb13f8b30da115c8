"""Subword segmentation using a join-based lattice and Viterbi decoding, entirely in Spark expressions.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches form the edges
of the word's lattice. They are grouped by word and folded in order of end position, keeping the best path to each
position.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is
meaningless. However, BPE always applies the lowest-ranked available merge, so its path has the smallest sorted list
of (rank, position) pairs over the merges that build the pieces. These lists combine by sorted merge and compare
lexicographically, which is all Viterbi requires, so the same fold reproduces the BPE ids exactly. This assumes that
no piece ranks before the pieces it is merged from, which follows from how BPE models are trained.

A path is a list of keys, each packing a rank, a position and an id into one integer. A piece has one key per merge,
plus an id key that ranks after all merge keys. A sorted path therefore ends with its ids in text order.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.llm.pieces import PieceModel, get_bpe_merges

# The Viterbi fold is quadratic in word length, and positions must fit in their bit field of a packed key.
MAX_WORD_LENGTH = 128

_BYTE_SHIFT = 28
_POSITION_SHIFT = 32
_RANK_SHIFT = 40
_ID_KEY = 1 << 62

# A unigram model scores an out-of-vocabulary character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def segment_words(
    words: DataFrame, model: PieceModel, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the piece ``ids`` per distinct ``(*key_cols, word)``, for words of 1 to ``MAX_WORD_LENGTH`` characters.

    Out-of-vocabulary characters use byte fallback if the model has byte pieces, and the unknown id otherwise. If the
    input is partitioned by ``key_cols`` or by ``word``, the edges are never shuffled.
    """
    word = F.col("word")
    start = F.col("start")
    end = F.col("end")
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(end - max_piece_length, F.lit(0)), end - 1)
            ),
        )
        .withColumn("piece", F.substring(word, start + 1, end - start))
    )
    piece_table = F.broadcast(
        words.sparkSession.createDataFrame(_build_piece_table(model))
    )
    edges = substrings.join(piece_table, "piece", "left").filter(
        F.isnotnull("keys") | (end - start == 1)
    )

    fields = [
        end,
        start,
        F.coalesce("keys", _unknown_keys(F.col("piece"), model)).alias("keys"),
    ]
    if not model.is_bpe:
        unknown_cost = UNKNOWN_PENALTY - pc.min(model.pieces["score"]).as_py()
        fields.append(F.coalesce(-F.col("score"), F.lit(unknown_cost)).alias("cost"))
    lattices = edges.groupBy(word, *key_cols).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("edges")
    )

    path = (
        _best_bpe_path(F.col("edges"))
        if model.is_bpe
        else _best_unigram_path(F.col("edges"))
    )
    ids = F.transform(
        F.filter(path, lambda key: key >= _ID_KEY),
        lambda key: (key % (1 << _BYTE_SHIFT)).cast("int"),
    )
    return lattices.select(*key_cols, word, ids.alias("ids"))


def _best_bpe_path(edges: Column) -> Column:
    return _viterbi(
        edges,
        _empty_keys(),
        lambda path, edge: F.sort_array(F.concat(path, _position_encoded_keys(edge))),
    )


def _best_unigram_path(edges: Column) -> Column:
    """Return the keys of the highest-scoring path, breaking ties in favour of the longer final piece."""

    def make_path(cost: Column, start: Column, keys: Column) -> Column:
        return F.struct(cost.alias("cost"), start.alias("start"), keys.alias("keys"))

    def extend(path: Column, edge: Column) -> Column:
        return make_path(
            path["cost"] + edge["cost"],
            edge["start"],
            F.concat(path["keys"], _position_encoded_keys(edge)),
        )

    return _viterbi(edges, make_path(F.lit(0.0), F.lit(0), _empty_keys()), extend)[
        "keys"
    ]


def _viterbi(edges: Column, empty_path: Column, extend) -> Column:
    """Return the minimum-cost path to the end of the word. The accumulator holds the best path to each position."""

    def relax(best_paths: Column, edge: Column) -> Column:
        best_to_end = F.least(
            F.get(best_paths, edge["end"]),
            extend(F.get(best_paths, edge["start"]), edge),
        )
        return F.concat(F.slice(best_paths, 1, edge["end"]), F.array(best_to_end))

    return F.aggregate(
        edges,
        F.array(empty_path),
        relax,
        lambda best_paths: F.element_at(best_paths, -1),
    )


def _position_encoded_keys(edge: Column) -> Column:
    return F.transform(
        edge["keys"],
        lambda key: key + F.shiftleft(edge["start"].cast("bigint"), _POSITION_SHIFT),
    )


def _empty_keys() -> Column:
    return F.array().cast("array<bigint>")


def _unknown_keys(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return F.array(F.lit(_ID_KEY + model.unknown_id))
    byte_ids = F.expr(f"array{model.byte_ids}")
    hex_digits = F.rpad(F.hex(character), 8, "0")
    byte_values = (
        F.conv(F.substring(hex_digits, 2 * offset + 1, 2), 16, 10).cast("int")
        for offset in range(4)
    )
    keys = (
        F.get(byte_ids, value) + (_ID_KEY | offset << _BYTE_SHIFT)
        for offset, value in enumerate(byte_values)
    )
    return F.slice(F.array(*keys), 1, F.octet_length(character))


def _build_piece_table(model: PieceModel) -> pa.Table:
    """Build a lookup table of each reachable ``piece`` with its ``score`` and its ``keys`` relative to position 0."""
    pieces = model.pieces.to_pylist()
    score_ranks = {
        score: rank
        for rank, score in enumerate(
            sorted({item["score"] for item in pieces}, reverse=True)
        )
    }
    piece_ranks = {item["piece"]: score_ranks[item["score"]] for item in pieces}
    rows = []
    for item in pieces:
        merges = get_bpe_merges(item["piece"], piece_ranks) if model.is_bpe else []
        if merges is not None:
            keys = [
                rank << _RANK_SHIFT | boundary << _POSITION_SHIFT
                for rank, boundary in merges
            ]
            rows.append(
                {
                    "piece": item["piece"],
                    "score": item["score"],
                    "keys": [*sorted(keys), _ID_KEY + item["id"]],
                }
            )
    return pa.Table.from_pylist(rows)
