"""Dictionary-encoded word n-grams: extraction from text, sorting and serialisation for shuffles."""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterbook.llm.arrays import (
    as_planes,
    decode_byte_planes,
    delta_encode,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from meterbook.llm.tasks import SLICE_BYTES, split_by_weight
from meterbook.llm.words import Words

# Words are identified by 63-bit hashes. These are the padding, start-of-text and end-of-text tokens.
PAST, START, END = 0, 1, 2


class Grams(NamedTuple):
    """N-grams as sorted distinct ``words`` and one row of ``codes`` into them per position."""

    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> "Grams":
        """Dictionary-encode n-grams given as one row of word hashes per position."""
        words, codes = _dense_rank(word_hashes.ravel())
        return cls(words, codes.reshape(word_hashes.shape))

    @classmethod
    def of_texts(cls, texts: pa.Array, order: int) -> tuple["Grams", np.ndarray]:
        """Return a window at each start token, word and end token, and the window count per text.

        Texts are ASCII-lowercased and split on ASCII whitespace. Null is treated as empty text.
        """
        slice_bounds = split_by_weight(
            pc.binary_length(texts).fill_null(0).to_numpy() + 1, SLICE_BYTES
        )
        parts = [
            Words.of(pc.ascii_lower(texts[start:end])) for start, end in slice_bounds
        ]
        hashes = [np.array([PAST, START, END]), *map(_hash_vocabulary, parts)]
        words, code_map = _dense_rank(np.concatenate(hashes))
        offsets = lengths_to_offsets([len(part_hashes) for part_hashes in hashes])[1:-1]
        counts = np.concatenate([part.counts for part in parts])

        starts = lengths_to_offsets(counts + order + 1)
        tokens = np.full(starts[-1], code_map[PAST])
        starts = starts[:-1]
        tokens[starts], tokens[starts + counts + 1] = code_map[START], code_map[END]
        encoded = [
            code_map[offset:][part.ids]
            for offset, part in zip(offsets, parts, strict=True)
        ]
        tokens[concat_ranges(starts + 1, counts)] = np.concatenate(encoded)
        is_window_start = tokens != code_map[PAST]
        codes = np.stack(
            [np.roll(tokens, -position)[is_window_start] for position in range(order)]
        )
        return cls(words, codes), counts + 2

    @classmethod
    def joined(cls, parts: Sequence["Grams"]) -> "Grams":
        """Concatenate n-gram lists, merging their vocabularies."""
        words, code_map = _dense_rank(np.concatenate([part.words for part in parts]))
        offsets = lengths_to_offsets([len(part.words) for part in parts])[:-1]
        codes = [
            code_map[offset:][part.codes]
            for offset, part in zip(offsets, parts, strict=True)
        ]
        return cls(words, np.hstack(codes))

    @classmethod
    def unpack(cls, packed: bytes, order: int) -> tuple["Grams", list[np.ndarray]]:
        """Deserialise the n-grams and extra columns produced by ``pack``."""
        word_deltas, first_code_deltas, *rest = decode_byte_planes(packed)
        codes = np.stack(
            [np.cumsum(first_code_deltas), *rest[: order - 1]], dtype=np.int32
        )
        return cls(np.cumsum(word_deltas), codes), rest[order - 1 :]

    def pack(self, *extra_columns: np.ndarray) -> bytes:
        """Serialise sorted n-grams and extra columns, storing only referenced words, once each."""
        used, codes = compact_codes(self.codes, len(self.words))
        return as_planes(
            [
                delta_encode(self.words[used]),
                delta_encode(codes[0]),
                *codes[1:],
                *extra_columns,
            ]
        )

    def take(self, indices: np.ndarray) -> "Grams":
        """Return the n-grams at the given indices."""
        return Grams(self.words, self.codes.take(indices, axis=1))

    def counted(self, counts: np.ndarray | None = None) -> tuple["Grams", np.ndarray]:
        """Return the sorted distinct n-grams and their summed ``counts`` (1 each by default)."""
        sort_order = argsort_ngrams(self.codes)
        grams = self.take(sort_order)
        starts = find_run_starts(*grams.codes)
        if counts is None:
            return grams.take(starts), np.diff(starts, append=len(sort_order))
        return grams.take(starts), np.add.reduceat(counts[sort_order], starts)

    def places_of(self, *queries: "Grams") -> np.ndarray:
        """Return each query n-gram's index in this list, which must be sorted and contain it."""
        size = self.codes.shape[1]
        sort_order = argsort_ngrams(Grams.joined([self, *queries]).codes)
        indices = np.empty_like(sort_order)
        indices[sort_order] = np.cumsum(sort_order < size) - 1
        return indices[size:]

    def by_range(self, boundaries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Range-partition sorted n-grams, yielding each non-empty range's ID and n-gram indices."""
        offsets = np.append(self._cut_at(boundaries), self.codes.shape[1])
        return (
            (n, np.arange(*offsets[n : n + 2]))
            for n in np.flatnonzero(np.diff(offsets)).tolist()
        )

    def _cut_at(self, boundaries: np.ndarray) -> np.ndarray:
        """Binary-search sorted n-grams for the left insertion point of each boundary.

        ``boundaries`` has one row of word hashes per position.
        """
        low = np.zeros(boundaries.shape[1], int)
        high = np.full(boundaries.shape[1], self.codes.shape[1])
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            diff = self.words[self.codes[:, mid]] - boundaries[:, active]
            is_before = diff[(diff != 0).argmax(axis=0), np.arange(len(mid))] < 0
            low[active[is_before]] = mid[is_before] + 1
            high[active[~is_before]] = mid[~is_before]
        return low


def argsort_ngrams(codes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort n-grams in lexicographic order.

    Sorting integers directly is several times faster than an argsort, so each n-gram's index is
    packed into the low bits of a key, below as many word codes as fit. Positions are processed from
    last to first, as in an LSD radix sort.
    """
    indices = sort_order = np.arange(codes.shape[1])
    index_bits = len(indices).bit_length()
    code_bits = int(codes.max(initial=1)).bit_length()
    for key_columns in batched(codes[::-1], (63 - index_bits) // code_bits):
        keys = indices.copy()
        for i, column in enumerate(key_columns):
            keys |= np.left_shift(
                column[sort_order], index_bits + i * code_bits, dtype=np.int64
            )
        keys.sort()
        sort_order = sort_order[keys & (1 << index_bits) - 1]
    return sort_order


def compact_codes(codes: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes in use (all below ``vocab_size``) and each code's index in them."""
    is_used = np.zeros(vocab_size, bool)
    code_map = np.empty(vocab_size, np.int32)
    is_used[codes] = True
    used = np.flatnonzero(is_used)
    code_map[used] = np.arange(len(used))
    return used, code_map[codes]


def _hash_vocabulary(words: Words) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, words.distinct())
    return (np.fromiter(hashes, np.uint64, len(words.vocabulary)) >> 1).view(np.int64)


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    sort_order = np.argsort(distinct)
    ranks = np.empty(len(distinct), np.int32)
    ranks[sort_order] = np.arange(len(distinct))
    return distinct[sort_order], ranks[encoded.indices.to_numpy()]
