"""Exact substring deduplication using suffix arrays over bounded-size shards.

Equal windows have equal anchors (see ``segments``), so partitioning segments by anchor splits the
search into independent shards:

1. Count anchors. An anchor that occurs only once in the corpus cannot be part of a duplicate.
2. Shuffle the segments of the remaining anchors to their shards, deduplicating equal segments. A
   suffix array over each anchor's distinct segments then makes equal windows adjacent.
3. Shuffle the duplicate windows back to their documents and remove the bytes they cover.

Tasks pre-aggregate before shuffling, so many copies of a segment add only one entry per task to a
shard. To handle any remaining skew, frequent anchors are split by a secondary key into bounded-size
groups, which are partitioned, deduplicated and sorted like any other anchor.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import (
    partition_by_shard,
    lookup_sorted,
    lengths_to_offsets,
    pack,
    pack_runs,
    find_run_starts,
    unpack,
    unpack_runs,
)
from meterbook.llm.segments import (
    ANCHOR,
    DOC_ID,
    START,
    TEXT_HASH,
    WINDOWS,
    Segmenter,
    deduplicate_segments,
)
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    repartition_by_shard,
    rows_to_columns,
    map_batches,
    iter_records,
    shard_count,
    slice_batches,
    store,
    temporary_tables,
)
from meterbook.llm.words import from_utf8_buffers, to_utf8_buffers

RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)
_PACKET_SCHEMA = pa.schema({"shard": pa.int32(), "packed": pa.binary()})
# Each record is either a packet of non-unique anchors with their row keys, or one frequent anchor.
_SHARED_PACKET_SCHEMA = pa.schema([*_PACKET_SCHEMA, ("frequent", pa.int32())])
_MARK_SCHEMA = pa.schema({"row": pa.int64(), "marks": pa.binary()})
_RUN_SCHEMA = pa.schema(
    {"place": pa.int64(), "text_hash": pa.int64(), "runs": pa.binary()}
)
# The first byte of a packet identifies its payload type.
_SEGMENTS, _REPEATS = b"S", b"R"

_ANCHORS_PER_BLOCK = 1_000_000
_SEGMENTS_PER_BLOCK = 200_000
# A truncated anchor hash is enough for counting: collisions cost time but do not affect the result.
_COUNTED_MASK = 2**48 - 1
_MARK_MASK = 2**32 - 1
# Frequent anchors are masked before broadcasting, which caps the list at 64 MB without omitting any.
# A rare anchor that collides with a frequent one is also split, consistently across tasks.
_SPLIT_MASK = 2**24 - 1


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, frequent: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes per row.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also starts earlier,
    either in a document with a smaller id or at a smaller offset in the same document. Matches are
    computed on the original input and may overlap, but never span documents. ``kept`` is binary
    because a removal may split a character. Anchors are compared by 64-bit hash and all other bytes
    are compared exactly. ``frequent`` is the count threshold for splitting an anchor and does not
    affect the result.

    Null texts are treated as empty and null ids sort last. Rows with the same id are ordered by
    text hash; duplicate rows count as one document and get the same result. Other columns are
    ignored. Long texts are not truncated, and empty input returns no rows.
    """
    spark = docs.sparkSession
    segmenter = Segmenter(length)
    shards = shard_count(docs, 16 * 1024**2)
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("place")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sort_key,
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    row_key = F.xxhash64("place", "text_hash").alias("row")
    map_shards = partial(_map_shards, shards)
    with temporary_tables(spark) as materialize:
        anchors = texts.select(row_key, "text")
        anchors = map_batches(
            anchors, partial(_partition_anchors, segmenter, shards), _PACKET_SCHEMA
        )
        shared = materialize(
            map_shards(
                anchors, partial(_count, shards, frequent), _SHARED_PACKET_SCHEMA
            )
        )
        frequent_anchors = (
            shared.filter("shard IS NULL").select("frequent").distinct().toArrow()
        )
        split_keys = spark.sparkContext.broadcast(
            np.sort(frequent_anchors["frequent"].to_numpy())
        )

        fingerprints = map_shards(
            shared.filter("shard IS NOT NULL"), _collect_shared_anchors, _MARK_SCHEMA
        )
        candidates = texts.select("*", row_key).join(fingerprints, "row")
        segments = map_batches(
            candidates,
            partial(_partition_segments, segmenter, shards, split_keys),
            _PACKET_SCHEMA,
        )
        duplicates = map_shards(
            segments, partial(_find_repeated_runs, segmenter, shards), _PACKET_SCHEMA
        )
        runs = store(map_shards(duplicates, _collect_runs, _RUN_SCHEMA))
    joined = texts.join(runs, ["place", "text_hash"], "left").select(
        "doc_id", "text", "runs"
    )
    return map_batches(joined, partial(_remove_repeated_spans, length), RESULT_SCHEMA)


def _map_shards(
    shards: int,
    packets: DataFrame,
    func: Callable[[Iterator[bytes]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply a function to the packets of each shard."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        for _, rows in groupby(iter_records(batches), itemgetter("shard")):
            yield from func(map(itemgetter("packed"), rows))

    return map_batches(
        repartition_by_shard(packets.select(_PACKET_SCHEMA.names), shards),
        process_partition,
        schema,
    )


def _shard_ids(values: np.ndarray, shards: int) -> np.ndarray:
    return values.view(np.uint64) % np.uint64(shards)


def _partition_anchors(
    segmenter: Segmenter, shards: int, batches: Batches
) -> Iterator[dict]:
    """Pre-aggregate anchor counts and send each anchor's first occurrence to the anchor's shard.

    The first occurrence carries the count. Later ones are already known to be shared, so they are
    emitted once per row with a zero count and partitioned by row key.
    """
    occurrences = (
        (batch["row"].to_numpy()[segments.texts], segments.anchors)
        for batch in slice_batches(batches)
        for segments in segmenter.cuts(*to_utf8_buffers(batch["text"]))
    )
    for block in batch_by_weight(
        occurrences, lambda chunk: len(chunk[0]), _ANCHORS_PER_BLOCK
    ):
        row_keys, anchors = map(np.concatenate, zip(*block, strict=True))
        order = np.argsort(anchors, kind="stable")
        group_starts = find_run_starts(anchors[order])
        counts = np.zeros(len(anchors), np.int64)
        counts[order[group_starts]] = np.diff(group_starts, append=len(anchors))
        distinct = np.sort(order[find_run_starts(anchors[order], row_keys[order])])
        row_keys = row_keys[distinct]
        anchors = anchors[distinct]
        counts = counts[distinct]
        shard_ids = _shard_ids(np.where(counts > 0, anchors, row_keys), shards)
        partitions = partition_by_shard(
            shard_ids, row_keys, anchors & _COUNTED_MASK, counts
        )
        yield rows_to_columns(
            [(shard, pack_runs(*columns)) for shard, columns in partitions],
            _PACKET_SCHEMA,
        )


def _count(shards: int, frequent: int, packets: Iterator[bytes]) -> Iterator[dict]:
    row_keys, anchors, counts = np.hstack(
        [unpack_runs(packet, 2) for packet in packets]
    )
    order = np.argsort(anchors)
    group_starts = find_run_starts(anchors[order])
    totals = np.add.reduceat(counts[order], group_starts)
    split_keys = anchors[order[group_starts[totals >= frequent]]] & _SPLIT_MASK
    yield rows_to_columns(
        [(None, None, key) for key in split_keys.tolist()], _SHARED_PACKET_SCHEMA
    )

    shared = np.repeat(totals > 1, np.diff(group_starts, append=len(order))) | (
        counts[order] == 0
    )
    shared = np.sort(order[shared])
    partitions = partition_by_shard(
        _shard_ids(row_keys[shared], shards),
        row_keys[shared],
        anchors[shared] & _MARK_MASK,
    )
    yield rows_to_columns(
        [(shard, pack_runs(*columns), None) for shard, columns in partitions],
        _SHARED_PACKET_SCHEMA,
    )


def _collect_shared_anchors(packets: Iterator[bytes]) -> Iterator[dict]:
    """Collect the distinct fingerprints of each row's shared anchors, merging duplicate rows."""
    blocks = batch_by_weight(
        (unpack_runs(packet, 1) for packet in packets), np.size, _ANCHORS_PER_BLOCK
    )
    pairs = np.zeros((2, 0), np.int64)
    for block in blocks:
        pairs = np.hstack([pairs, *block])
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        pairs = pairs[:, find_run_starts(*pairs)]
    row_starts = find_run_starts(pairs[0])
    fingerprints = from_utf8_buffers(
        pairs[1].astype(np.uint32), 4 * np.append(row_starts, pairs.shape[1])
    )
    yield {"row": pairs[0, row_starts], "marks": fingerprints}


def _unpack_integers(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat integer array and the row index of each value."""
    data, offsets = to_utf8_buffers(column)
    values = np.frombuffer(data.tobytes(), dtype)
    return values, np.repeat(
        np.arange(len(column)), np.diff(offsets) // values.itemsize
    )


def _extract_segments(
    segmenter: Segmenter, split_keys: np.ndarray, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    data, offsets = to_utf8_buffers(batch["text"])
    fingerprints, row_indices = _unpack_integers(batch["marks"], np.uint32)
    fingerprints = np.sort(row_indices << 32 | fingerprints)
    doc_keys = np.stack([batch[name].to_numpy() for name in ("place", "text_hash")])
    for segments in segmenter.cuts(data, offsets):
        segments = segments.take(
            lookup_sorted(
                fingerprints, segments.texts << 32 | segments.anchors & _MARK_MASK
            )[0]
        )
        is_split = lookup_sorted(
            split_keys, (segments.anchors & _SPLIT_MASK).astype(np.int32)
        )[0]
        unsplit = segments.take(~is_split)
        pairs = segments.take(is_split).in_pairs()
        for subset, contents in (
            (unsplit, segmenter.contents(data, unsplit)),
            (pairs, segmenter.split_contents(data, pairs)),
        ):
            yield np.vstack(
                [
                    doc_keys[:, subset.texts],
                    subset.starts - offsets[subset.texts],
                    contents,
                ]
            )


def _partition_segments(
    segmenter: Segmenter, shards: int, split_keys: Broadcast, batches: Batches
) -> Iterator[dict]:
    """Partition distinct segments by anchor and known duplicates by document."""
    tables = (
        table
        for batch in slice_batches(batches)
        for table in _extract_segments(segmenter, split_keys.value, batch)
    )
    for block in batch_by_weight(
        tables, lambda table: table.shape[1], _SEGMENTS_PER_BLOCK
    ):
        distinct, duplicates = deduplicate_segments(np.hstack(block))
        partitions = partition_by_shard(_shard_ids(distinct[ANCHOR], shards), *distinct)
        yield rows_to_columns(
            [(shard, _SEGMENTS + pack(*rows)) for shard, rows in partitions],
            _PACKET_SCHEMA,
        )
        yield _pack_runs(duplicates, shards)


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Sort runs of windows by document and position, deduplicate them and merge adjacent runs."""
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, find_run_starts(*runs)]
    window_offsets = lengths_to_offsets(runs[WINDOWS])
    group_starts = find_run_starts(
        runs[DOC_ID], runs[TEXT_HASH], runs[START] - window_offsets[:-1]
    )
    merged = runs[:, group_starts]
    merged[WINDOWS] = np.diff(window_offsets[np.append(group_starts, runs.shape[1])])
    return merged


def _pack_runs(runs: np.ndarray, shards: int) -> dict:
    runs = _merge_runs(runs)
    partitions = partition_by_shard(
        _shard_ids(runs[DOC_ID] + runs[TEXT_HASH], shards), *runs
    )
    return rows_to_columns(
        [(shard, _REPEATS + pack(*rows)) for shard, rows in partitions], _PACKET_SCHEMA
    )


def _find_repeated_runs(
    segmenter: Segmenter, shards: int, packets: Iterator[bytes]
) -> Iterator[dict]:
    segments = [np.zeros((segmenter.table_rows, 0), np.int64)]
    known_runs = []
    for packet in packets:
        if packet.startswith(_SEGMENTS):
            segments.append(unpack(packet[1:], segmenter.table_rows))
        else:
            known_runs.append(unpack(packet[1:], WINDOWS + 1))
    segments, duplicates = deduplicate_segments(np.hstack(segments))
    yield _pack_runs(
        np.hstack([*known_runs, duplicates, *segmenter.repeated_windows(segments)]),
        shards,
    )


def _collect_runs(packets: Iterator[bytes]) -> Iterator[dict]:
    runs = _merge_runs(
        np.hstack([unpack(packet[1:], WINDOWS + 1) for packet in packets])
    )
    doc_starts = find_run_starts(runs[DOC_ID], runs[TEXT_HASH])
    pairs = np.ascontiguousarray(runs[[START, WINDOWS]].T, np.int32).ravel()
    yield {
        "place": runs[DOC_ID, doc_starts],
        "text_hash": runs[TEXT_HASH, doc_starts],
        "runs": from_utf8_buffers(pairs, 8 * np.append(doc_starts, runs.shape[1])),
    }


def _remove_repeated_spans(length: int, batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        data, offsets = to_utf8_buffers(batch["text"])
        pairs, row_indices = _unpack_integers(batch["runs"], np.int32)
        # Pad each text by one position so that ranges from adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        order = np.argsort(pairs[::2] + padded_offsets[row_indices[::2]])
        row_indices = row_indices[::2][order]
        starts = pairs[::2][order] + padded_offsets[row_indices]
        ends = np.maximum.accumulate(starts + pairs[1::2][order] + length - 1)
        group_starts = np.flatnonzero(starts > np.append(-1, ends[:-1]))
        row_indices = row_indices[group_starts]
        ends = np.append(ends[group_starts[1:] - 1], ends[-1:])
        starts = starts[group_starts] - padded_offsets[row_indices]
        ends = ends - padded_offsets[row_indices]

        boundaries = np.stack([starts, ends], axis=1) + offsets[row_indices, None]
        interval_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": from_utf8_buffers(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
