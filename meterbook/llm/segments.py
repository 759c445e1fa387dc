"""Split texts into segments so that equal windows fall into segments with equal anchors.

A window's anchor is its fixed-length substring with the smallest hash (a minimizer; Roberts et al.,
2004). Consecutive windows with the same anchor form a segment. Because every window in a segment
contains the anchor, the segment is stored as the anchor's hash plus the flanking bytes on either
side, and the suffix array treats the whole anchor as a single symbol.

Segments are stored in an int64 table with one column per segment and one row per field. The row
indices are defined below.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from meterbook.llm.suffix_array import suffix_array
from meterbook.llm.tasks import split_by_weight
from meterbook.llm.words import from_utf8_buffers

# Location fields: the document key and the offset of the segment's first window in that document.
DOC_ID, TEXT_HASH, START = range(3)
# Content fields: window count, byte count before the anchor, anchor hash, then the flanking bytes.
WINDOWS, BEFORE, ANCHOR, FLANKS = range(3, 7)

_WINDOWS_PER_BATCH = 2**16
_SYMBOLS_PER_ARRAY = 20_000


class Cuts(NamedTuple):
    """Segments of a batch of texts, with positions relative to the concatenated texts."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> "Cuts":
        """Select segments by index or boolean mask."""
        return Cuts(*(column[selection] for column in self))

    def in_pairs(self) -> "Cuts":
        """Split into segments of at most two windows, paired by their distance from the anchor."""
        segment_indices = np.repeat(np.arange(len(self.starts)), self.windows)
        starts = concat_ranges(self.starts, self.windows)
        pair_starts = find_run_starts(
            segment_indices, (self.anchor_starts[segment_indices] - starts) // 2
        )
        window_counts = np.diff(pair_starts, append=len(starts))
        return self.take(segment_indices[pair_starts])._replace(
            starts=starts[pair_starts], windows=window_counts
        )


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into minimizer-based segments using windows of ``length`` bytes."""

    length: int

    @property
    def flank(self) -> int:
        """Number of window bytes outside the anchor. Larger values give fewer, longer segments."""
        return 4 * (7 * self.length // 100)

    @property
    def table_rows(self) -> int:
        """Number of rows in a segment table."""
        return FLANKS + self.flank // 4

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Cuts]:
        """Yield segments in bounded batches, skipping windows that cross a text boundary."""
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + self.length - 1
            ]
            hashes = _window_hashes(chunk, self.length - self.flank)
            anchor_starts = _leftmost_minima(hashes, self.flank + 1)
            # Also break runs where windows start or stop crossing a text boundary.
            breaks = offsets[np.searchsorted(offsets, chunk_start) :][:, None] - [
                chunk_start,
                chunk_start + self.length - 1,
            ]
            is_start = np.zeros(len(anchor_starts), bool)
            is_start[find_run_starts(anchor_starts)] = is_start[
                breaks[(breaks >= 0) & (breaks < len(anchor_starts))]
            ] = True
            starts = np.flatnonzero(is_start)
            text_indices = np.searchsorted(offsets, starts + chunk_start, "right") - 1
            window_counts = np.diff(starts, append=len(is_start))
            anchor_starts = anchor_starts[starts].astype(np.int64)
            segments = Cuts(
                text_indices,
                starts + chunk_start,
                window_counts,
                anchor_starts + chunk_start,
                hashes[anchor_starts].view(np.int64),
            )
            yield segments.take(
                segments.starts + self.length <= offsets[text_indices + 1]
            )

    def contents(self, data: np.ndarray, segments: Cuts) -> np.ndarray:
        """Build the table rows from ``WINDOWS`` onward, zeroing bytes outside each segment."""
        prefix_lengths = segments.anchor_starts - segments.starts
        flank_offsets = np.arange(2 * self.flank) - self.flank
        positions = (
            segments.anchor_starts[:, None]
            + flank_offsets
            + (flank_offsets >= 0) * (self.length - self.flank)
        )
        flanks = data.take(positions, mode="clip") * self._inside(
            flank_offsets, prefix_lengths, segments.windows
        )
        return np.vstack(
            [
                segments.windows,
                prefix_lengths,
                segments.anchors,
                flanks.view(np.int64).T,
            ]
        )

    def split_contents(self, data: np.ndarray, pairs: Cuts) -> np.ndarray:
        """Like ``contents`` for the output of ``in_pairs``, salting the anchor with a secondary key.

        The key covers the bytes that both windows of a pair would share, so equal windows still
        have equal anchors. Only one byte at either end can vary, so at most 257 * 257 distinct
        segments share a key, no matter how frequent the anchor is.
        """
        prefix_lengths = (pairs.anchor_starts - pairs.starts) // 2 * 2
        overlaps = pairs._replace(
            starts=pairs.anchor_starts - prefix_lengths, windows=0 * prefix_lengths
        )
        keys = np.zeros(len(prefix_lengths), np.uint64)
        for row in self.contents(data, overlaps):
            keys = splitmix64(keys + row.astype(np.uint64))
        contents = self.contents(data, pairs)
        contents[ANCHOR - WINDOWS] = keys.view(np.int64)
        return contents

    def _inside(
        self,
        flank_offsets: np.ndarray,
        prefix_lengths: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        suffix_lengths = self.flank + window_counts - 1 - prefix_lengths
        return (flank_offsets >= -prefix_lengths[:, None]) & (
            flank_offsets < suffix_lengths[:, None]
        )

    def repeated_windows(self, table: np.ndarray) -> Iterator[np.ndarray]:
        """Find windows that duplicate an earlier window in a table of distinct segments.

        Yields the rows through ``WINDOWS`` for each run of duplicate windows. Each anchor's segments
        are sorted by location, so the first of a set of equal windows is the earliest occurrence.
        """
        table = table[:, np.lexsort(table[[START, TEXT_HASH, DOC_ID, ANCHOR]])]
        group_sizes = np.diff(find_run_starts(table[ANCHOR]), append=table.shape[1])
        table = table[:, np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        group_offsets = lengths_to_offsets(group_sizes)
        symbol_counts = np.diff(
            lengths_to_offsets(table[WINDOWS] + self.flank)[group_offsets]
        )
        for start, end in split_by_weight(symbol_counts, _SYMBOLS_PER_ARRAY):
            yield self._sort_and_compare(
                table[:, group_offsets[start] : group_offsets[end]],
                group_sizes[start:end],
            )

    def _sort_and_compare(
        self, table: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        flanks = np.ascontiguousarray(table[FLANKS:].T).view(np.uint8).astype(np.int32)
        anchor_symbols = 256 + np.repeat(np.arange(len(group_sizes)), group_sizes)
        in_segment = self._inside(
            np.arange(2 * self.flank) - self.flank, table[BEFORE], table[WINDOWS]
        )
        padded_symbols = np.insert(flanks, self.flank, anchor_symbols, axis=1)
        symbols = padded_symbols[np.insert(in_segment, self.flank, True, axis=1)]
        offsets = lengths_to_offsets(table[WINDOWS] + self.flank)
        is_window = np.zeros(len(symbols), bool)
        is_window[concat_ranges(offsets[:-1], table[WINDOWS])] = True

        order = suffix_array(symbols)
        order = order[is_window[order]]
        windows = sliding_window_view(symbols, self.flank + 1)[order]
        group_starts = np.flatnonzero(
            np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
        )
        is_window[np.minimum.reduceat(order, group_starts)] = False

        duplicates = np.flatnonzero(is_window)
        segment_indices = np.searchsorted(offsets, duplicates, "right") - 1
        run_starts = find_run_starts(
            segment_indices, duplicates - np.arange(len(duplicates))
        )
        runs = table[: WINDOWS + 1, segment_indices[run_starts]]
        runs[START] += duplicates[run_starts] - offsets[segment_indices[run_starts]]
        runs[WINDOWS] = np.diff(run_starts, append=len(duplicates))
        return runs


def deduplicate_segments(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's earliest occurrence, and the rows through ``WINDOWS`` of its duplicates.

    A segment listed twice at the same location is not reported as a duplicate of itself.
    """
    contents = np.ascontiguousarray(table[WINDOWS:].T)
    offsets = np.arange(len(contents) + 1) * 8 * contents.shape[1]
    content_ids = (
        from_utf8_buffers(contents.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort([*table[[START, TEXT_HASH, DOC_ID]], content_ids])
    group_starts = find_run_starts(content_ids[order])
    locations = table[: WINDOWS + 1, order]
    duplicates = np.setdiff1d(
        find_run_starts(content_ids[order], *locations[:WINDOWS]),
        group_starts,
        assume_unique=True,
    )
    return table[:, order[group_starts]], locations[:, duplicates]


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``length`` bytes by prefix doubling."""
    span = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = splitmix64(words.astype(np.uint64))
    while span < length:
        step = min(span, length - span)
        multiplier = splitmix64(np.array([span], np.uint64)) | np.uint64(1)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        span = span + step
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys.astype(np.uint32)
