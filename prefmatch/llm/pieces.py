"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from prefmatch.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_starts,
    string_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker. Pieces and words in this module use a literal space instead.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A loaded model. ``pieces`` holds the normal pieces ``(piece, id, score)``, and ``surfaces`` maps ids to bytes.

    ``word_proto`` is the model with normalisation disabled, for text that is already normalised.
    """

    proto: bytes
    word_proto: bytes
    is_bpe: bool
    pieces: pa.Table
    unknown_id: int
    byte_ids: tuple[int, ...]
    surfaces: pa.Array
    opening_surfaces: pa.Array

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and pre-tokenise the texts, returning the flattened words and the word count of each text.

        Texts are split between any two characters that are not adjacent in any piece. No piece can span such a
        boundary, so the words can be encoded independently.
        """
        normalised = pa.array(
            self._processor.normalize(texts.to_pylist()), pa.large_string()
        )
        content, lengths = string_bytes(
            pc.replace_substring(normalised, SPACE_MARK, " ")
        )
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_byte_pairs(content)]
        is_boundary[lengths_to_offsets(lengths)] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        return words, np.diff(np.searchsorted(offsets, lengths_to_offsets(lengths)))

    def encode_word(self, word: str) -> list[int]:
        return self._word_processor.encode(word)

    def join_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids in each list into a single unknown id."""
        if self.byte_ids:
            return ids
        flat_ids = ids.flatten().to_numpy()
        rows = pc.list_parent_indices(ids).to_numpy()
        keep_mask = np.ones(len(flat_ids), bool)
        keep_mask[1:] = (
            (flat_ids[1:] != self.unknown_id)
            | (flat_ids[:-1] != self.unknown_id)
            | (rows[1:] != rows[:-1])
        )
        return to_list_array(
            flat_ids[keep_mask], np.bincount(rows[keep_mask], minlength=len(ids))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        flat_ids = ids.flatten()
        rows = pc.list_parent_indices(ids)
        has_surface = pc.greater(pc.binary_length(self.surfaces), 0).take(flat_ids)
        surface_indices = flat_ids.filter(has_surface).to_numpy().copy()
        rows = rows.filter(has_surface).to_numpy()
        surface_indices[run_starts(rows)] += len(self.surfaces)
        surfaces = pa.concat_arrays([self.surfaces, self.opening_surfaces]).take(
            surface_indices
        )
        joined = pc.binary_join(
            to_list_array(surfaces, np.bincount(rows, minlength=len(ids))), b""
        )
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in joined.to_pylist()
            )
            texts = pa.array(
                [
                    text.translate(dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD))
                    for text in escaped
                ]
            )
        return pc.if_else(ids.is_valid(), texts, None)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.word_proto)

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Boolean lookup table of the byte pairs that occur within a piece or a multi-byte character."""
        content, lengths = string_bytes(self.pieces["piece"].combine_chunks())
        joinable = np.arange(1 << 16) & 0xC0 == 0x80
        joinable[
            np.delete(_byte_pairs(content), lengths_to_offsets(lengths)[1:-1] - 1)
        ] = True
        return joinable


def load_model(path: str | None = None) -> PieceModel:
    """Load a BPE or unigram model from ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only BPE and unigram models that put the space before a word are supported."
        )
    if any(
        token.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for token in proto.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")

    def decode_piece(token: ModelProto.SentencePiece, strip_space: bool) -> bytes:
        if token.type == piece_types.BYTE:
            return bytes([int(token.piece[1:-1], 16)])
        if token.type != piece_types.NORMAL:
            return (
                trainer.unk_surface.encode()
                if token.type == piece_types.UNKNOWN
                else b""
            )
        return (
            (token.piece.removeprefix(SPACE_MARK) if strip_space else token.piece)
            .replace(SPACE_MARK, " ")
            .encode()
        )

    strip_prefix = normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    surfaces, start_surfaces = (
        pa.array([decode_piece(token, strip) for token in proto.pieces])
        for strip in (False, strip_prefix)
    )
    normal_pieces = [
        {
            "piece": token.piece.replace(SPACE_MARK, " "),
            "id": token_id,
            "score": token.score,
        }
        for token_id, token in enumerate(proto.pieces)
        if token.type == piece_types.NORMAL
    ]
    piece_to_id = {token.piece: token_id for token_id, token in enumerate(proto.pieces)}
    normalizer.ClearField("precompiled_charsmap")
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    return PieceModel(
        proto=model_bytes,
        word_proto=proto.SerializeToString(),
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        pieces=pa.Table.from_pylist(normal_pieces),
        unknown_id=next(
            token_id
            for token_id, token in enumerate(proto.pieces)
            if token.type == piece_types.UNKNOWN
        ),
        byte_ids=(
            tuple(piece_to_id[f"<0x{byte:02X}>"] for byte in range(256))
            if trainer.byte_fallback
            else ()
        ),
        surfaces=surfaces,
        opening_surfaces=start_surfaces,
    )


def get_bpe_merges(
    piece: str, ranks: Mapping[str, int]
) -> list[tuple[int, int]] | None:
    """Return the BPE merges that build a piece from its characters, as ``(rank, removed boundary)`` pairs.

    Return None if the piece is unreachable by BPE, in which case it never appears in any encoding.
    """
    bounds, merges = list(range(len(piece) + 1)), []
    while len(bounds) > 2:
        spans = (
            (piece[start:end], middle)
            for start, middle, end in zip(bounds, bounds[1:], bounds[2:])
        )
        merge = min(
            ((ranks[merged], middle) for merged, middle in spans if merged in ranks),
            default=None,
        )
        if merge is None:
            return None
        merges.append(merge)
        bounds.remove(merge[1])
    return merges


def _byte_pairs(content: np.ndarray) -> np.ndarray:
    return content[:-1].astype(np.uint16) << 8 | content[1:]
