"""Serialise arrays to compressed bytes, which are much smaller than native Spark arrays in files and shuffles."""

import numpy as np
import pyarrow as pa
import zstandard

from prefmatch.llm.batches import to_list_array, lengths_to_offsets, string_bytes

_COUNT_BYTES = 4


def pack_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return zstandard.compress(sink.getvalue())


def unpack_rows(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        zstandard.decompress(packed.as_buffer())
    ).read_next_batch()


def pack_lists(lists: pa.ListArray) -> bytes:
    """Compress lists of 32-bit integers. Values are split into byte planes (byte shuffle) for better compression."""
    return _pack(
        lists.value_lengths().to_numpy(), _to_byte_planes(lists.flatten().to_numpy())
    )


def unpack_lists(packed: pa.BinaryScalar) -> pa.ListArray:
    lengths, payload = _unpack(packed)
    return to_list_array(_from_byte_planes(payload), lengths)


def pack_strings(strings: pa.Array) -> bytes:
    payload, lengths = string_bytes(strings)
    return _pack(lengths, payload.tobytes())


def unpack_strings(packed: pa.BinaryScalar) -> pa.StringArray:
    lengths, payload = _unpack(packed)
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(payload)
    )


def _pack(lengths: np.ndarray, payload: bytes) -> bytes:
    return zstandard.compress(
        len(lengths).to_bytes(_COUNT_BYTES) + _to_byte_planes(lengths) + payload
    )


def _unpack(packed: pa.BinaryScalar) -> tuple[np.ndarray, bytes]:
    raw = zstandard.decompress(packed.as_buffer())
    payload_start = _COUNT_BYTES + 4 * int.from_bytes(raw[:_COUNT_BYTES])
    return _from_byte_planes(raw[_COUNT_BYTES:payload_start]), raw[payload_start:]


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
