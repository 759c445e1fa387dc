"""Re-Pair grammar compression (Larsson and Moffat, 2000) and the file format for token id shards.

As in the approximate variant of Claude and Navarro (2010), each pass replaces many frequent pairs
at once. When two pairs overlap, the more frequent one takes priority.

A file contains a header followed by these little-endian arrays:

    terminals   uint32  the token id of each terminal symbol
    rules       symbol  the pair of symbols that each nonterminal expands to
    lengths     uint32  the number of ids that each symbol expands to
    marks       uint64  seek index: the number of ids before every 1,024th symbol of the sequence
    doc_ids     int64   one per document, 0 if the id is null
    has_id      uint8   validity flag, one per document
    doc_ends    uint64  the end offset of each document, in ids
    sequence    symbol  the compressed ids

Symbols take two bytes, or four if the shard has more than 65,536 distinct symbols.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)

_MAGIC = b"REPAIR01"
# Magic bytes, bytes per symbol, and the counts of terminals, rules, documents and symbols.
_HEADER = struct.Struct("<8s5Q")
_SYMBOLS_PER_INDEX_ENTRY = 1024
_TABLE_BITS = 18
# A rule and its length cost eight bytes and each use saves two, so four uses only break even.
_MIN_PAIR_FREQUENCY = 5


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``len(terminals)`` map to ids; the rest to symbol pairs."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, sequence: np.ndarray) -> np.ndarray:
        """Decode a sequence to token ids, expanding each distinct symbol once, level by level."""
        lengths = self.lengths.astype(np.int64)
        first_rule = len(self.terminals)
        is_used = np.bincount(sequence, minlength=len(lengths)) > 0
        starts = lengths_to_offsets(lengths * is_used)
        expanded = np.empty(starts[-1], np.uint32)
        symbols = np.flatnonzero(is_used)
        positions = starts[:-1][is_used]
        while len(symbols):
            is_terminal = symbols < first_rule
            expanded[positions[is_terminal]] = self.terminals[symbols[is_terminal]]
            left, right = self.rules[symbols[~is_terminal] - first_rule].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[~is_terminal], positions[~is_terminal] + lengths[left]]
            )
        return expanded[concat_ranges(starts[sequence], lengths[sequence])]


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ids into a grammar and a symbol sequence, iterating until no pair saves space.

    If two adjacent symbols form a rare pair, no later pair across that boundary can be frequent,
    so the boundary is marked inactive. A symbol between two inactive boundaries is finalized and
    removed from the working set, which keeps later passes cheap.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype(np.uint32)
    rules = [np.zeros((0, 2), np.uint32)]
    lengths = np.ones(len(terminals), np.uint32)
    sequence = (np.cumsum(is_present) - 1).astype(_symbol_dtype(len(terminals)))[ids]
    positions, is_active = (
        np.arange(len(ids), dtype=np.int32),
        np.arange(len(ids)) < len(ids) - 1,
    )
    finalized = np.full(len(ids), -1, np.int32)
    while len(sequence):
        sequence, keep_mask, is_active, pairs = _replace_pairs(
            sequence, is_active, len(lengths)
        )
        rules.append(pairs)
        lengths = np.append(lengths, lengths[pairs].sum(axis=1, dtype=np.uint32))
        sequence, positions, is_active = (
            np.compress(keep_mask, a) for a in (sequence, positions, is_active)
        )
        is_pending = (is_active | np.roll(is_active, 1)) & bool(len(pairs))
        done = np.flatnonzero(~is_pending)
        pending = np.flatnonzero(is_pending)
        finalized[positions[done]] = sequence[done]
        sequence, positions, is_active = (
            sequence[pending],
            positions[pending],
            is_active[pending],
        )
    symbol_dtype = _symbol_dtype(len(lengths))
    grammar = Grammar(terminals, np.concatenate(rules).astype(symbol_dtype), lengths)
    return grammar, np.compress(finalized >= 0, finalized).astype(symbol_dtype)


def _symbol_dtype(n_symbols: int) -> type:
    return np.uint16 if n_symbols <= 2**16 else np.uint32


def _replace_pairs(
    sequence: np.ndarray, is_active: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, ...]:
    """Run one replacement pass. ``is_active`` flags whether the boundary after each symbol is active.

    Returns the updated symbols, a mask of those to keep, the updated boundary flags, and the pairs
    replaced by the new symbols, which are numbered from ``next_symbol``.
    """
    bits = 8 * sequence.itemsize
    widened = sequence.astype(f"u{2 * sequence.itemsize}")
    pairs = widened << bits | np.roll(widened, -1)
    sorted_pairs = np.sort(np.compress(is_active, pairs))
    starts = find_run_starts(sorted_pairs)
    counts = np.diff(starts, append=len(sorted_pairs))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_FREQUENCY)
    # Break ties by hash: ordering by value would replace one pair per pass in a run of ascending ids.
    candidates = sorted_pairs[starts[frequent]]
    candidates = candidates[
        np.lexsort([splitmix64(candidates.astype(np.uint64)), counts[frequent]])
    ]

    priority, is_active = _compute_pair_priorities(pairs, is_active, candidates)
    is_local_max = priority > 0
    is_local_max[1:] &= priority[1:] > priority[:-1]
    is_local_max[:-1] &= priority[:-1] > priority[1:]
    positions = np.flatnonzero(is_local_max)
    pair_indices = priority[positions] - 1
    is_accepted = (
        np.bincount(pair_indices, minlength=len(candidates)) >= _MIN_PAIR_FREQUENCY
    )
    positions = positions[is_accepted[pair_indices]]
    pair_indices = pair_indices[is_accepted[pair_indices]]

    new_sequence = sequence.astype(
        _symbol_dtype(next_symbol + np.count_nonzero(is_accepted))
    )
    new_sequence[positions] = (next_symbol - 1 + np.cumsum(is_accepted))[pair_indices]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1], is_active[positions] = False, is_active[positions + 1]
    rules = np.stack([candidates[is_accepted] >> bits, candidates[is_accepted]], axis=1)
    return new_sequence, keep_mask, is_active, rules.astype(sequence.dtype)


def _compute_pair_priorities(
    pairs: np.ndarray, is_active: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each active pair's 1-based index in ``candidates`` (else 0) and the new active flags.

    A pair stays active if it hashes to an occupied slot, since it may be a candidate.
    """

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return values * values.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
            bits - _TABLE_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    hash_table = np.zeros(2**_TABLE_BITS, np.int32)
    np.maximum.at(
        hash_table,
        hash_to_slot(candidates),
        np.arange(1, len(candidates) + 1, dtype=np.int32),
    )
    priority = hash_table.take(hash_to_slot(pairs)) * is_active
    is_active = priority > 0
    priority *= np.append(pairs[:1], candidates).take(priority) == pairs
    # Pairs overlap within a run of one symbol, so only every other occurrence can be replaced.
    repeats = np.flatnonzero((priority[1:] == priority[:-1]) & (priority[1:] > 0)) + 1
    run_starts = find_run_starts(repeats - np.arange(len(repeats)))
    index_in_run = concat_ranges(
        np.zeros(len(run_starts), np.int64), np.diff(run_starts, append=len(repeats))
    )
    priority[repeats[index_in_run % 2 == 0]] = 0
    return priority, is_active


def encode_shard(doc_ids: pa.Array, doc_lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Compress and serialize a shard. ``ids`` holds the concatenated token ids of its documents."""
    grammar, sequence = compress(ids)
    symbol_dtype = f"<u{sequence.itemsize}"
    counts = map(len, (grammar.terminals, grammar.rules, doc_ids, sequence))
    sections = [
        (grammar.terminals, "<u4"),
        (grammar.rules, symbol_dtype),
        (grammar.lengths, "<u4"),
        (
            lengths_to_offsets(grammar.lengths[sequence])[:-1:_SYMBOLS_PER_INDEX_ENTRY],
            "<u8",
        ),
        (doc_ids.fill_null(0).to_numpy(), "<i8"),
        (doc_ids.is_valid().to_numpy(zero_copy_only=False), "u1"),
        (np.cumsum(doc_lengths), "<u8"),
        (sequence, symbol_dtype),
    ]
    header = _HEADER.pack(_MAGIC, sequence.itemsize, *counts)
    return header + b"".join(
        values.astype(dtype).tobytes() for values, dtype in sections
    )


class ShardReader:
    """Random-access shard reader that fetches and expands only the symbols around a given range."""

    def __init__(self, source: pa.NativeFile):
        magic, width, n_terminals, n_rules, n_docs, n_symbols = _HEADER.unpack(
            source.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")

        def read_section(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                source.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self.grammar = Grammar(
            read_section("<u4", n_terminals),
            read_section(f"<u{width}", 2 * n_rules).reshape(-1, 2),
            read_section("<u4", n_terminals + n_rules),
        )
        self._marks = read_section("<i8", -(-n_symbols // _SYMBOLS_PER_INDEX_ENTRY))
        self.doc_ids = pa.array(
            read_section("<i8", n_docs), mask=read_section("u1", n_docs) == 0
        )
        self.doc_bounds = np.append(0, read_section("<i8", n_docs))
        self._source, self._offset = source, source.tell()
        self._width, self._symbols = width, n_symbols

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, with offsets relative to the shard."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        index_entry = int(np.searchsorted(self._marks, start, "right")) - 1
        symbol_start = index_entry * _SYMBOLS_PER_INDEX_ENTRY
        symbol_stop = min(
            int(np.searchsorted(self._marks, stop)) * _SYMBOLS_PER_INDEX_ENTRY,
            self._symbols,
        )
        data = self._source.read_at(
            (symbol_stop - symbol_start) * self._width,
            self._offset + symbol_start * self._width,
        )
        symbols = np.frombuffer(data, f"<u{self._width}", symbol_stop - symbol_start)
        bounds = self._marks[index_entry] + lengths_to_offsets(
            self.grammar.lengths[symbols]
        )
        low = np.searchsorted(bounds, start, "right") - 1
        high = np.searchsorted(bounds, stop)
        return self.grammar.expand(symbols[low:high])[
            start - bounds[low] : stop - bounds[low]
        ]
