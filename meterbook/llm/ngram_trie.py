"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each level lists its nodes in sorted order, and monotone pointers give each parent's child range. A
child is stored as its word ID plus the last value of the previous range, so the whole level is
monotone too and a child lookup is one successor search relative to its context. Each node packs
three quantised values into one integer. The file uses the Arrow IPC format and is memory-mapped.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterbook.llm.arrays import lengths_to_offsets, find_run_starts
from meterbook.llm.elias_fano import EliasFano
from meterbook.llm.files import creating, open_memory_mapped
from meterbook.llm.ngrams import argsort_ngrams

# Per-node values, stored as quantised negative log10: the smoothed probability of the last word
# given its context, the lower-order probability it replaces, and the backoff weight as a context.
VALUES = ("chance", "shorter", "backoff")


class TrieLevel(NamedTuple):
    """Sorted nodes of one n-gram order: one row of ``codes`` per position, and their ``values``."""

    codes: np.ndarray
    values: np.ndarray


class TraversalStep(NamedTuple):
    """The query ``rows`` that match at a level, with their matched ``nodes`` and ``parents``."""

    rows: np.ndarray
    nodes: np.ndarray
    parents: np.ndarray


def write_trie(
    path: str,
    words: np.ndarray,
    levels: Sequence[TrieLevel],
    counts: np.ndarray,
    bits: int,
) -> int:
    """Write levels coded against sorted ``words``, plus unigram counts; return the file size."""
    fields = {
        "words": EliasFano.encode(words),
        "counts": EliasFano.encode(lengths_to_offsets(counts)),
    }
    parent_codes = np.zeros((0, 1), np.int32)
    for depth, (codes, values) in enumerate(levels):
        # When sorted together with the parent level, each node's context directly follows its parent.
        is_parent = (
            argsort_ngrams(np.hstack([parent_codes, codes[:-1]]))
            < parent_codes.shape[1]
        )
        parents = np.cumsum(is_parent)[~is_parent] - 1
        pointers = lengths_to_offsets(
            np.bincount(parents, minlength=parent_codes.shape[1])
        )
        word_ids = codes[-1] + 1
        deltas = np.diff(word_ids, prepend=0)
        range_starts = find_run_starts(parents)
        deltas[range_starts] = word_ids[range_starts]
        packed = (values << _value_bit_shifts(bits)).sum(axis=0)
        fields[f"pointers {depth}"] = EliasFano.encode(pointers)
        fields[f"children {depth}"] = EliasFano.encode(lengths_to_offsets(deltas))
        fields[f"values {depth}"] = packed.astype(_packed_value_dtype(bits)).tobytes()
        parent_codes = codes
    columns = {
        name: pa.array([content], pa.large_binary()) for name, content in fields.items()
    }
    table = pa.table(columns, metadata={"bits": str(bits)})
    with creating(path) as sink:
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        return sink.tell()


class Trie:
    """A memory-mapped reader for one shard's trie."""

    def __init__(self, path: str) -> None:
        reader = pa.ipc.open_file(open_memory_mapped(path))
        batch = reader.get_batch(0)
        self._bits = int(reader.schema.metadata[b"bits"])

        def iter_buffers(prefix: str) -> Iterator[memoryview]:
            names = (name for name in reader.schema.names if name.startswith(prefix))
            return (memoryview(batch[name].buffers()[2] or b"") for name in names)

        (self._words,), (self._counts,), self._pointers, self._children = (
            list(map(EliasFano.over, iter_buffers(name)))
            for name in ("words", "counts", "pointers", "children")
        )
        self._values = [
            np.frombuffer(buffer, _packed_value_dtype(self._bits))
            for buffer in iter_buffers("values")
        ]

    def walk(self, words: np.ndarray, codes: np.ndarray) -> Iterator[TraversalStep]:
        """Traverse the trie, yielding the query n-grams that still match at each level.

        ``codes`` has one row of indices into ``words`` per position. Sorted input is fastest,
        because adjacent n-grams then share lookups.
        """
        word_ids, is_known = self._words.successor(words)
        rows = np.arange(codes.shape[1])
        nodes = np.zeros(codes.shape[1], np.int64)
        for pointers, children, level_codes in zip(
            self._pointers, self._children, codes, strict=False
        ):
            query_codes = level_codes[rows]
            in_vocab = np.flatnonzero(is_known[query_codes])
            rows, parents, query_codes = (
                rows[in_vocab],
                nodes[in_vocab],
                query_codes[in_vocab],
            )
            lookup_starts = find_run_starts(parents, query_codes)
            context_starts = find_run_starts(parents[lookup_starts])
            # Each level starts with a 0, so child k is entry k + 1 and follows its base entry.
            start, end = (
                pointers.at(parents[lookup_starts[context_starts]] + n) for n in (0, 1)
            )
            run_lengths = np.diff(context_starts, append=len(lookup_starts))
            targets = (
                children.at(start).repeat(run_lengths)
                + word_ids[query_codes[lookup_starts]]
                + 1
            )
            indices, is_equal = children.successor(targets)
            child_nodes = np.where(
                is_equal & (indices <= end.repeat(run_lengths)), indices - 1, -1
            )
            nodes = child_nodes.repeat(np.diff(lookup_starts, append=len(rows)))
            matched = np.flatnonzero(nodes >= 0)
            rows, nodes = rows[matched], nodes[matched]
            yield TraversalStep(rows, nodes, parents[matched])

    def values(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the quantised values of the given nodes, one row per entry in ``VALUES``."""
        return (
            self._values[depth][nodes] >> _value_bit_shifts(self._bits)
            & 2**self._bits - 1
        )

    def counts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the exact counts of the given unigram nodes."""
        run_starts = find_run_starts(nodes)
        counts = self._counts.at(nodes[run_starts] + 1) - self._counts.at(
            nodes[run_starts]
        )
        return counts.repeat(np.diff(run_starts, append=len(nodes)))


def _value_bit_shifts(bits: int) -> np.ndarray:
    return bits * np.arange(len(VALUES))[:, None]


def _packed_value_dtype(bits: int) -> np.dtype:
    return np.min_scalar_type(-(2 ** (bits * len(VALUES)))).newbyteorder("<")
