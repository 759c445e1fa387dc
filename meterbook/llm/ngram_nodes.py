"""Per-shard n-gram counts used during training, and the probabilities derived from them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterbook.llm.arrays import lengths_to_offsets, find_run_starts
from meterbook.llm.files import creating, open_input_file
from meterbook.llm.ngrams import PAST, Grams


@dataclass(frozen=True)
class Nodes:
    """N-grams of all orders, padded with ``PAST`` and sorted so that each follows its context.

    The three rows of ``figures`` hold each node's count, its number of stored children, and the
    total count of those children.
    """

    grams: Grams
    figures: np.ndarray

    @classmethod
    def of_windows(
        cls, windows: Grams, counts: np.ndarray, min_count: int
    ) -> tuple["Nodes", np.ndarray]:
        """Return nodes for the storable prefixes of sorted distinct windows, and a boundary mask.

        Prefixes of the first and last window are boundary nodes, which other shards may also count.
        They are kept regardless of ``min_count`` and excluded from their parents' statistics.
        """
        order, prefixes = len(windows.codes), []
        for depth in range(order):
            starts = find_run_starts(*windows.codes[: depth + 1])
            totals = np.add.reduceat(counts, starts)
            is_boundary = np.zeros(len(starts), bool)
            is_boundary[[0, -1]] = True
            retained = np.flatnonzero(
                is_boundary | (totals >= (min_count if depth else 1))
            )
            retained = retained[
                windows.words[windows.codes[depth, starts[retained]]] != PAST
            ]
            prefixes.append(
                np.stack(
                    [
                        starts[retained] * order + depth,
                        totals[retained],
                        is_boundary[retained],
                    ]
                )
            )
        prefixes = np.hstack(prefixes)
        sort_keys, totals, is_boundary = prefixes[
            :, np.argsort(prefixes[0], kind="stable")
        ]
        codes = windows.codes[:, sort_keys // order] + 1
        codes[np.arange(order)[:, None] > sort_keys % order] = 0
        nodes = cls(
            Grams(np.append(PAST, windows.words), codes), np.tile(totals, (3, 1))
        )

        interior = np.flatnonzero((is_boundary == 0) & (nodes.depths > 0))
        nodes.figures[1] = np.bincount(nodes.parents[interior], minlength=len(totals))
        nodes.figures[2] = np.bincount(
            nodes.parents[interior], totals[interior], len(totals)
        )
        return nodes, is_boundary > 0

    @classmethod
    def read(cls, path: str, order: int) -> "Nodes":
        """Load nodes saved by ``write``."""
        with open_input_file(path) as source:
            grams, stats = Grams.unpack(source.read(), order)
        return cls(grams, np.stack(stats))

    def write(self, path: str) -> None:
        """Write the nodes to a file on shared storage."""
        with creating(path) as sink:
            sink.write(self.grams.pack(*self.figures))

    @cached_property
    def depths(self) -> np.ndarray:
        """Each node's depth: its number of words minus one."""
        return (self.grams.words != PAST)[self.grams.codes].sum(axis=0) - 1

    @cached_property
    def parents(self) -> np.ndarray:
        """The index of each node's context, or 0 for unigrams."""
        parents = np.zeros(len(self.depths), np.int64)
        for depth in range(1, len(self.grams.codes)):
            last_parent = np.maximum.accumulate(
                (self.depths == depth - 1) * np.arange(len(parents))
            )
            parents += last_parent * (self.depths == depth)
        return parents

    def settled(
        self, boundary_grams: Grams, stats: np.ndarray, min_count: int
    ) -> "Nodes":
        """Apply global boundary statistics, then prune non-unigrams below ``min_count``."""
        corrected = self.figures.copy()
        corrected[:, self.grams.places_of(boundary_grams)] = stats
        retained = np.flatnonzero((self.depths == 0) | (corrected[0] >= min_count))
        return Nodes(self.grams.take(retained), corrected[:, retained])

    def backoffs(self, discount: float) -> np.ndarray:
        """Return each node's backoff weight: the mass not assigned to its stored children."""
        counts, num_children, child_totals = self.figures
        return (counts - child_totals + discount * num_children) / counts

    def terms(self, discount: float, unknown_prob: float) -> np.ndarray:
        """Return each node's interpolation terms, where P = terms[0] + terms[1] * P(suffix)."""
        counts = self.figures[0]
        is_unigram = self.depths == 0
        discounted = np.where(
            is_unigram,
            counts * unknown_prob,
            (counts - discount) / counts[self.parents],
        )
        return np.stack(
            [discounted, np.where(is_unigram, 1, self.backoffs(discount)[self.parents])]
        )

    def endings(self) -> Grams:
        """Return all non-empty proper suffixes of the nodes, shortest first for each node."""
        suffixes = (
            np.pad(self.grams.codes[num_dropped:, rows], [(0, num_dropped), (0, 0)])
            for num_dropped, rows in self._shortenings()
        )
        return Grams(self.grams.words, np.hstack([self.grams.codes[:, :0], *suffixes]))

    def shorter_chances(self, terms: np.ndarray, unknown_prob: float) -> np.ndarray:
        """Return each node's lower-order probability, given the ``terms`` of all ``endings``."""
        probs = np.full(len(self.depths), unknown_prob)
        suffix_groups = list(self._shortenings())
        split_points = lengths_to_offsets([len(rows) for _, rows in suffix_groups])[1:]
        for (_, rows), (discounted, weight) in zip(
            suffix_groups, np.hsplit(terms, split_points), strict=False
        ):
            probs[rows] = discounted + weight * probs[rows]
        return probs

    def _shortenings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length to drop, longest first, with the indices of longer nodes."""
        prefix_lengths = range(len(self.grams.codes) - 1, 0, -1)
        return (
            (num_dropped, np.flatnonzero(self.depths >= num_dropped))
            for num_dropped in prefix_lengths
        )
