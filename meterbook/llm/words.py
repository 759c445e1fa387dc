"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from meterbook.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

# Lookup tables indexed by byte value: 1 for word bytes, 0 for separators.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# Digits, lowercase ASCII letters and all non-ASCII bytes.
ALPHANUMERIC = bytes(
    byte > 0x7F or chr(byte).isdigit() or chr(byte).islower() for byte in range(256)
)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each whitespace-delimited word, and each text's word offsets.

    Words are hashed in place in 8-byte chunks, which is faster than extracting them first.
    """
    data, offsets = to_utf8_buffers(texts)
    raw = data.tobytes()
    starts, ends = _word_boundaries(raw, offsets, NOT_WHITESPACE)
    chunks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked = chunks[positions] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64(masked ^ splitmix64(remaining_bytes.view(np.uint64)))

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_words] - starts[long_words] - 1) // 8
    positions = starts[long_words].repeat(tail_counts) + 8 * concat_ranges(
        np.ones_like(tail_counts), tail_counts
    )
    tail_hashes = hash_chunks(
        positions, ends[long_words].repeat(tail_counts) - positions
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def _word_boundaries(raw: bytes, offsets: np.ndarray, word_bytes: bytes) -> np.ndarray:
    """Return a 2 x n array with the start and end byte offsets of each word."""
    in_word = np.frombuffer(b"\0" + raw.translate(word_bytes) + b"\0", bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    # Split runs of word bytes that span a text boundary by inserting an end and a start there.
    splits = np.unique(offsets[in_word[offsets] & in_word[offsets + 1]]).repeat(2)
    return (
        np.insert(edges, np.searchsorted(edges, splits), splits).reshape(-1, 2).T.copy()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    # Byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> "Words":
        """Tokenize texts into maximal runs of word bytes."""
        data, offsets = to_utf8_buffers(texts)
        raw = data.tobytes()
        separators = bytes(b for b in range(256) if not word_bytes[b])
        starts, ends = _word_boundaries(raw, offsets, word_bytes)
        word_data = np.frombuffer(raw.translate(None, separators), np.uint8)
        encoded = from_utf8_buffers(
            word_data, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list. Converting via NumPy is several times faster."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.distinct())
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]
