"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a set of positional shingles, ordered by ascending corpus
frequency. A document span can reach the containment threshold only if it contains one of the first
few shingles, so only that prefix is joined with the corpus. The position of a matching shingle
determines the candidate span. Length and position filters prune most candidates, and the rest are
verified shingle by shingle.

The windows stay in a DataFrame, and the corpus is scanned twice regardless of their number: once to
count shingles and once to find the prefix shingles. A bounded-size Bloom filter removes nearly all
other shingles before the joins.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from meterbook.llm.tasks import (
    Batches,
    map_batches,
    aggregate_for_skew_join,
    row_key,
    slice_batches,
    unused_column_name,
    store,
    temporary_tables,
)
from meterbook.llm.words import ALPHANUMERIC, Words

# Allowed Bloom filter sizes, as log2 of the number of bits: 1 to 32 MB.
SIEVE_BITS = range(23, 29)
_BITS_PER_SHINGLE = 128
_SHINGLE_WORDS = 3

_WINDOW_SCHEMA = pa.schema(
    {"item_id": pa.string(), "length": pa.int32(), "shingles": pa.list_(pa.int64())}
)
_SHINGLE_COUNT_SCHEMA = pa.schema({"shingle": pa.int64(), "count": pa.int64()})
_PROBE_TYPE = pa.struct(
    {"shingle": pa.int64(), "position": pa.int32(), "around": pa.list_(pa.int64())}
)
_PROBED_DOC_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.binary(),
        "n_words": pa.int64(),
        "probes": pa.list_(_PROBE_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. It matches
    a document span of the same length that has at least a ``min_containment`` fraction of its
    shingles at the same positions; at 1, every word must match. ``hit_words`` holds the word
    positions covered by any match, and ``item_ids`` the matching items' ids as sorted strings.

    Null texts have no words, and items without words match nothing. An item with a null id adds to
    ``hit_words`` but not ``item_ids``; duplicate ids are listed once. Duplicate rows each get a
    result. Other columns are ignored. Long texts and items are searched in full. Empty ``docs``
    gives no rows, and an empty ``benchmark`` gives no hits.
    """
    items = benchmark.selectExpr("string(item_id) AS item_id", "text")
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )
    with temporary_tables(docs.sparkSession) as materialize:
        windows = map_batches(items, partial(_extract_windows, window), _WINDOW_SCHEMA)
        windows = materialize(windows.withColumn("window", F.xxhash64("shingles")))
        prefixes = materialize(_select_prefix_shingles(windows, docs, min_containment))
        probe = partial(
            _probe_bloom_filter,
            _build_bloom_filter(prefixes),
            _max_shingle_offset(window),
        )
        probed = materialize(map_batches(texts, probe, _PROBED_DOC_SCHEMA))

        hits = (
            _find_occurrences(probed, prefixes, _max_shingle_offset(window))
            .join(windows.select("window", "item_id").distinct(), "window")
            .groupBy("row_key")
            .agg(
                F.expr("collect_set((start, start + length - 1 AS end)) AS stretches"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        hit_words_expr = "array_distinct(flatten(transform(stretches, s -> sequence(s.start, s.end))))"
        return store(
            probed.join(hits, "row_key", "left").selectExpr(
                *("doc_id", "row_key", "n_words"),
                f"sort_array(ifnull({hit_words_expr}, array())) AS hit_words",
                "sort_array(ifnull(item_ids, array())) AS item_ids",
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` reports no hits."""
    hits = find_contamination(docs, benchmark, **kwargs).filter("size(hit_words) > 0")
    key_col = unused_column_name(docs, "contaminated")
    contaminated_keys = store(hits.select(F.col("row_key").alias(key_col)).distinct())
    return docs.join(contaminated_keys, row_key() == F.col(key_col), "left_anti")


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, min_containment: float
) -> DataFrame:
    """Select the rarest shingles of each distinct window: one more than the allowed mismatches."""
    min_matches = F.greatest(
        F.ceil(F.size("shingles") * min_containment - 1e-9), F.lit(1)
    )
    distinct_windows = windows.select(
        "window", "length", "shingles", min_matches.alias("needed")
    ).distinct()
    exploded = distinct_windows.select(
        "*", F.posexplode("shingles").alias("place", "shingle")
    )
    bloom_filter = _build_bloom_filter(
        windows.select("length", F.explode("shingles").alias("shingle"))
    )
    counts = map_batches(
        docs.select("text"), partial(_count, bloom_filter), _SHINGLE_COUNT_SCHEMA
    )
    counts = aggregate_for_skew_join(counts, "shingle", F.sum("count").alias("count"))
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "place"
    )
    return (
        exploded.join(counts, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        # Shingles absent from the corpus count toward the prefix length but need no lookup.
        .filter("rarity <= size(shingles) - needed + 1 AND count > 0")
        .drop("rarity", "count")
    )


def _find_occurrences(
    probed: DataFrame, prefixes: DataFrame, max_offset: int
) -> DataFrame:
    doc_shingles_expr = f"slice(around, {max_offset} - place + 1, size(shingles))"
    match_count_expr = f"size(array_remove(zip_with(shingles, {doc_shingles_expr}, (a, b) -> a = b), false))"
    return (
        probed.select("row_key", "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("place"))
        # The window must lie entirely within the document.
        .filter("start >= 0 AND start + length <= n_words")
        .filter(f"{match_count_expr} >= needed")
        .select("row_key", "window", "start", "length")
    )


def _max_shingle_offset(window: int) -> int:
    """Return the maximum offset of a window's last shingle from its first."""
    return max(window - _SHINGLE_WORDS, 0)


class _BloomFilter(NamedTuple):
    """Bloom filter that sets two bits per shingle. False positives increase as it fills up."""

    words: np.ndarray
    widths: list[int]

    def passing(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle width, yield all shingle hashes and the positions that pass the filter."""
        remaining = words.remaining()
        shingles = _hash_shingles(words)
        for width in self.widths:
            hashes = shingles[width - 1]
            positions = np.flatnonzero(self._is_set(hashes))
            yield hashes, positions[
                self._is_set(hashes[positions] >> 32) & (remaining[positions] >= width)
            ]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        return self.words[hashes >> 6 & len(self.words) - 1] >> (hashes & 63) & 1 > 0


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from rows with a ``shingle`` and its window ``length``."""
    counts_by_width = dict(
        shingles.groupBy(F.least("length", F.lit(_SHINGLE_WORDS))).count().collect()
    )
    log2_bits = (sum(counts_by_width.values()) * _BITS_PER_SHINGLE).bit_length()
    num_words = 2 ** min(max(log2_bits, SIEVE_BITS[0]), SIEVE_BITS[-1]) // 64
    hashes = shingles.selectExpr(
        "explode(array(shingle, shiftright(shingle, 32))) AS hash"
    )
    grouped = hashes.groupBy(F.expr(f"shiftright(hash, 6) & {num_words - 1}"))
    indices, values = (
        grouped.agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))")).toArrow().columns
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[indices.to_numpy()] = values.to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(
        _BloomFilter(bitset, sorted(counts_by_width))
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _hash_shingles(words: Words) -> np.ndarray:
    """Return the 64-bit hash of the shingle starting at each position, with one row per width."""
    rows = [words.hashes()]
    for offset in range(1, _SHINGLE_WORDS):
        rows.append(splitmix64(3 * rows[-1] + np.roll(rows[0], -offset)))
    return np.stack(rows).view(np.int64)


def _extract_windows(window: int, batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        words = _words(batch["text"])
        lengths = np.minimum(words.counts, window)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = lengths.repeat(window_counts)
        widths = np.minimum(lengths, _SHINGLE_WORDS)
        shingle_counts = lengths - widths + 1
        shingles = _hash_shingles(words)[
            widths.repeat(shingle_counts) - 1, concat_ranges(starts, shingle_counts)
        ]
        yield {
            "item_id": batch["item_id"].take(
                np.arange(len(batch)).repeat(window_counts)
            ),
            "length": lengths,
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(shingle_counts), shingles
            ),
        }


def _count(bloom_filter: Broadcast, batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        for shingles, positions in bloom_filter.value.passing(_words(batch["text"])):
            distinct, counts = np.unique(shingles[positions], return_counts=True)
            yield {"shingle": distinct, "count": counts}


def _probe_bloom_filter(
    bloom_filter: Broadcast, max_offset: int, batches: Batches
) -> Iterator[dict]:
    """Emit shingles that pass the filter with their neighbours, so verification needs no text."""
    neighbour_offsets = np.arange(-max_offset, max_offset + 1)
    for batch in slice_batches(batches):
        words = _words(batch["text"])
        candidates = [np.zeros((0, len(neighbour_offsets) + 1), np.int64)]
        for shingles, positions in bloom_filter.value.passing(words):
            context = shingles.take(positions[:, None] + neighbour_offsets, mode="clip")
            candidates.append(np.column_stack([positions, context]))
        candidates = np.vstack(candidates)
        candidates = candidates[np.argsort(candidates[:, 0], kind="stable")]
        positions = candidates[:, 0]
        context = candidates[:, 1:]
        doc_offsets = np.searchsorted(positions, words.bounds)
        columns = [
            context[:, max_offset],
            (positions - words.bounds[:-1].repeat(np.diff(doc_offsets))).astype(
                np.int32
            ),
            pa.ListArray.from_arrays(
                np.arange(len(candidates) + 1) * len(neighbour_offsets), context.ravel()
            ),
        ]
        probes = pa.StructArray.from_arrays(columns, fields=list(_PROBE_TYPE))
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_words": words.counts,
            "probes": pa.ListArray.from_arrays(doc_offsets, probes),
        }
