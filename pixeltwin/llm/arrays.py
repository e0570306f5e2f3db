"""NumPy and Arrow helpers for ragged arrays, hashing and integer compression."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_binary_runs(blobs: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate consecutive runs of non-null blobs, without copying their bytes."""
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[blobs.offset + offsets]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to Python dicts one at a time, to limit memory use when they contain large blobs."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance, so small values compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(blob: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into signed or unsigned 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
        blob[0], -1
    )
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel().view(dtype)
