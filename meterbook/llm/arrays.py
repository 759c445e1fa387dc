"""NumPy helpers for ragged arrays, hashing and compact shuffle payloads."""

import io
from collections.abc import Iterator, Sequence
from struct import Struct

import numpy as np
import zstandard

# Header of a packed column: the number of values and the bytes per value.
_COLUMN_HEADER = Struct("<IB")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first index."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted ``keys``, and the indices of those matches."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit keys, ignoring the low bits needed to hold an index.

    A plain sort is several times faster than an argsort, and hashes rarely collide in the high bits.
    """
    mask = (1 << len(keys).bit_length()) - 1
    return np.sort(keys & ~mask | np.arange(len(keys))) & mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def as_planes(columns: Sequence[np.ndarray]) -> bytes:
    """Split integer columns into as many byte planes as each needs, and compress them.

    Bytes of equal significance are stored together, so small and repeated values compress well.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for column in columns:
        num_planes = (int(column.max(initial=0)).bit_length() + 7) // 8
        num_planes = 8 if column.min(initial=0) < 0 else num_planes
        parts.append(compressor.compress(_COLUMN_HEADER.pack(len(column), num_planes)))
        for plane in range(num_planes):
            parts.append(compressor.compress((column >> 8 * plane).astype(np.uint8)))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def decode_byte_planes(packed: bytes) -> Iterator[np.ndarray]:
    """Yield the columns encoded by ``as_planes``."""
    stream = io.BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(packed))
    while header := stream.read(_COLUMN_HEADER.size):
        length, num_planes = _COLUMN_HEADER.unpack(header)
        column = np.zeros((length, 8), np.uint8)
        for plane in range(num_planes):
            column[:, plane] = np.frombuffer(stream.read(length), np.uint8)
        yield column.view("<i8").ravel()


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns of 64-bit integers to compressed bytes."""
    return as_planes(
        [np.asarray(column).astype(np.int64, copy=False) for column in columns]
    )


def unpack(packed: bytes, num_columns: int) -> np.ndarray:
    """Deserialize the columns written by ``pack`` as signed integers."""
    return np.concatenate(list(decode_byte_planes(packed))).reshape(num_columns, -1)


def pack_runs(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Like ``pack``, but run-length encode ``keys``, whose values otherwise compress poorly."""
    starts = find_run_starts(keys)
    packed_keys = pack(keys[starts], np.diff(starts, append=len(keys)))
    return len(packed_keys).to_bytes(4) + packed_keys + pack(*columns)


def unpack_runs(packed: bytes, num_columns: int) -> np.ndarray:
    """Deserialize the keys and the ``num_columns`` other columns written by ``pack_runs``."""
    keys_end = 4 + int.from_bytes(packed[:4])
    return np.vstack(
        [
            np.repeat(*unpack(packed[4:keys_end], 2)),
            unpack(packed[keys_end:], num_columns),
        ]
    )


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive values. Decode with ``np.cumsum``."""
    return np.diff(values, prepend=values.dtype.type(0))


def partition_by_shard(
    shards: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each non-empty shard's id and its rows of the columns, preserving row order."""
    downcast_shards = shards.astype(np.min_scalar_type(int(shards.max(initial=0))))
    order = np.argsort(downcast_shards, kind="stable")
    for rows in np.split(order, find_run_starts(downcast_shards[order]))[1:]:
        yield int(shards[rows[0]]), [column[rows] for column in columns]
