"""Score texts with a sharded n-gram model, loading at most one shard at a time per task.

Each window of a text is routed to the shard whose range contains it and looked up in that shard's
trie. Every matched node replaces the shorter n-gram's log probability with its own, cancels its
context's backoff penalty, and adds its own backoff in case the next word has no longer match. These
terms sum to exactly the standard backoff score (Heafield, Koehn and Lavie, 2012). They are integer
quantization steps, so the sum does not depend on the order in which shards respond.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import log10
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import (
    as_planes,
    partition_by_shard,
    decode_byte_planes,
    delta_encode,
    lengths_to_offsets,
    find_run_starts,
)
from meterbook.llm.ngram_model import BLOCK_BYTES, Model
from meterbook.llm.ngram_trie import Trie
from meterbook.llm.ngrams import START, Grams, argsort_ngrams, compact_codes
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    repartition_by_shard,
    rows_to_columns,
    map_batches,
    iter_records,
    shard_count,
    slice_batches,
    unused_column_name,
    store,
)

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

# Target amount of input text served by each task, no matter how small the model is.
_LANE_BYTES = 16 * 1024**2
_MAX_BUFFERED_SUMS = 1_000_000

_REQUEST_SCHEMA = pa.schema(
    {
        "lane": pa.int32(),
        "shard": pa.int32(),
        "owners": pa.binary(),
        "packed": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema({"lane": pa.int32(), "packed": pa.binary()})
_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(["text_key", "copies", "n_tokens", "n_known", "steps"], pa.int64())
    | {"log_counts": pa.float64()}
)


class _RoutingTable(NamedTuple):
    """Each shard's first n-gram and the offsets of its lanes (one partition per serving task)."""

    firsts: np.ndarray
    lanes: np.ndarray


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add a ``score`` column with the model's log10 probability of each row's full ``text``.

    ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` counts the tokens seen
    in training. ``base_score`` is the exact unigram log10 probability. A null or empty text consists
    of only the end-of-text token, and identical texts get the same score regardless of id. Existing
    columns with these four names are replaced, and empty input returns no rows.
    """
    spark = docs.sparkSession
    text_key = F.xxhash64("text")
    routes = _build_routing_table(docs, model)
    build_requests = partial(
        _build_requests, model, spark.sparkContext.broadcast(routes)
    )
    requests = map_batches(
        docs.select(text_key.alias("text_key"), "text"), build_requests, _REQUEST_SCHEMA
    )
    tasks = int(routes.lanes[-1])
    responses = map_batches(
        repartition_by_shard(requests, tasks, "lane"),
        partial(_serve_requests, model, tasks),
        _RESPONSE_SCHEMA,
    )
    sums = map_batches(
        repartition_by_shard(responses, tasks, "lane"),
        _aggregate_responses,
        _SUMS_SCHEMA,
    )

    # Every duplicate of a text contributed to its sums, so divide by the number of copies.
    n_tokens, n_known, steps = (
        F.expr(f"{n} DIV copies") for n in ("n_tokens", "n_known", "steps")
    )
    unknown_log_prob = log10(model.unknown)
    base_score = F.col("log_counts") / F.col("copies") + n_tokens * unknown_log_prob
    smoothed_score = -model.step * (
        steps + n_tokens * round(-unknown_log_prob / model.step)
    )
    score_cols = (
        c.alias(n)
        for c, n in zip(
            (n_tokens, n_known, base_score, smoothed_score), SCORE_COLUMNS, strict=True
        )
    )
    join_key = unused_column_name(docs, "text_key")
    scores = store(sums.select(F.col("text_key").alias(join_key), *score_cols))
    return (
        docs.drop(*SCORE_COLUMNS)
        .withColumn(join_key, text_key)
        .join(scores, join_key, "left")
        .drop(join_key)
    )


def _build_routing_table(docs: DataFrame, model: Model) -> _RoutingTable:
    """Allocate lanes by expected load. Any task can read a shard, so hot shards get several."""
    shards = model.shards(docs.sparkSession).toArrow().sort_by("shard")
    loads = shards["load"].to_numpy() + 1
    target_lanes = loads / loads.sum() * shard_count(docs, _LANE_BYTES)
    lane_counts = np.maximum(np.rint(target_lanes), 1).astype(np.int64)
    lower_bounds = np.stack(
        [shards[column].to_numpy() for column in model.settings.places]
    )
    return _RoutingTable(lower_bounds, lengths_to_offsets(lane_counts))


def _build_requests(
    model: Model, routes: Broadcast, batches: Batches
) -> Iterator[dict]:
    lower_bounds, lane_offsets = routes.value
    for block in slice_batches(batches, limit=BLOCK_BYTES):
        keys, distinct, copies = np.unique(
            block["text_key"], return_index=True, return_counts=True
        )
        ngrams, sizes = Grams.of_texts(
            block["text"].take(distinct), model.settings.order
        )
        text_indices = np.arange(len(keys), dtype=np.int32).repeat(sizes)
        rows = argsort_ngrams(ngrams.codes)
        ngrams = ngrams.take(rows)
        text_indices = text_indices[rows]
        starts = find_run_starts(*ngrams.codes, text_indices)
        ngrams = ngrams.take(starts)
        text_indices = text_indices[starts]
        frequencies = np.diff(starts, append=len(rows)) * copies[text_indices]

        packets = []
        for shard, rows in ngrams.by_range(lower_bounds):
            first_lane, end_lane = lane_offsets[shard : shard + 2]
            for local_lane, (lane_rows,) in partition_by_shard(
                keys[text_indices[rows]] % (end_lane - first_lane), rows
            ):
                lane_texts, local_indices = compact_codes(
                    text_indices[lane_rows], len(keys)
                )
                packed = ngrams.take(lane_rows).pack(
                    local_indices, frequencies[lane_rows]
                )
                packets.append(
                    (
                        int(first_lane) + local_lane,
                        shard,
                        keys[lane_texts].tobytes(),
                        packed,
                    )
                )
        yield rows_to_columns(packets, _REQUEST_SCHEMA)


def _serve_requests(model: Model, tasks: int, batches: Batches) -> Iterator[dict]:
    """Compute each shard's partial sums per text and partition them by text key for aggregation."""
    for partials in batch_by_weight(
        _compute_partial_sums(model, batches),
        lambda part: len(part[0]),
        _MAX_BUFFERED_SUMS,
    ):
        keys, sums = _sum_by_key(partials)
        partitions = partition_by_shard(
            keys % tasks, keys, *sums[:-1].astype(np.int64), sums[-1].view(np.int64)
        )
        packets = [
            (lane, as_planes([delta_encode(lane_keys), *lane_sums]))
            for lane, (lane_keys, *lane_sums) in partitions
        ]
        yield rows_to_columns(packets, _RESPONSE_SCHEMA)


def _compute_partial_sums(
    model: Model, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each request's text keys and their partial sums, with one row per aggregate."""
    for shard, packets in groupby(iter_records(batches), itemgetter("shard")):
        trie = Trie(model.file(shard))
        for packet in packets:
            ngrams, (text_indices, frequencies) = Grams.unpack(
                packet["packed"], model.settings.order
            )
            steps, counts = _look_up_ngrams(trie, ngrams)
            is_token = (ngrams.words != START)[ngrams.codes[0]]
            counts *= is_token
            terms = ~is_token, is_token, counts > 0, steps, np.log10(counts + 1)
            partial_sums = np.stack(
                [np.bincount(text_indices, term * frequencies) for term in terms]
            )
            yield np.frombuffer(packet["owners"], np.int64), partial_sums


def _aggregate_responses(batches: Batches) -> Iterator[dict]:
    def decode_response(packet: dict) -> tuple[np.ndarray, np.ndarray]:
        key_deltas, *int_sums, float_bits = decode_byte_planes(packet["packed"])
        return np.cumsum(key_deltas), np.stack([*int_sums, float_bits.view(float)])

    totals = []
    for partials in batch_by_weight(
        map(decode_response, iter_records(batches)),
        lambda p: len(p[0]),
        _MAX_BUFFERED_SUMS,
    ):
        totals = [_sum_by_key(totals + partials)]
    for keys, sums in totals:
        yield dict(zip(_SUMS_SCHEMA.names, [keys, *sums], strict=True))


def _sum_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = map(np.hstack, zip(*partials, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(
        sums.take(order, axis=1), starts, axis=1
    )


def _look_up_ngrams(trie: Trie, ngrams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's quantized cost relative to an unknown word, and its first word's count."""
    steps, counts = np.zeros((2, ngrams.codes.shape[1]), np.int64)
    for depth, (rows, nodes, parents) in enumerate(trie.walk(*ngrams)):
        cost, lower_order_cost, backoff = trie.values(depth, nodes)
        if depth:
            steps[rows] += (
                cost - lower_order_cost - trie.values(depth - 1, parents)[-1] + backoff
            )
        else:
            # The start-of-text token serves as context but is never predicted.
            is_token = ngrams.words[ngrams.codes[0, rows]] != START
            steps[rows], counts[rows] = (
                cost - lower_order_cost
            ) * is_token + backoff, trie.counts(nodes)
    return steps, counts
