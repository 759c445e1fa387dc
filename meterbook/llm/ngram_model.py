"""Train an n-gram language model and store it as sharded Elias-Fano tries.

Word probabilities use interpolated absolute discounting. Given a context ``h``,

    P(w | h) = (c(h w) - discount) / c(h) + backoff(h) * P(w | h without its first word)

where the first term applies only to stored n-grams and ``backoff(h)`` is the remaining probability
mass. Unigrams have probability (c + 1) / (N + V + 1), which reserves mass for an unknown word.

N-grams are range-partitioned into shards of roughly equal size. This avoids skew: the n-grams of a
very frequent word or bigram span many shards, and only the few contexts on a shard boundary (the
boundary nodes) are counted in more than one. Once those counts are aggregated, a shard needs only
the interpolation terms of its n-grams' suffixes, which it requests from the shards that own them.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from math import log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook import folders
from meterbook.llm.arrays import as_planes, decode_byte_planes, lengths_to_offsets
from meterbook.llm.ngram_nodes import Nodes
from meterbook.llm.ngram_trie import TrieLevel, write_trie
from meterbook.llm.ngrams import PAST, START, Grams
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    repartition_by_shard,
    rows_to_columns,
    map_batches,
    iter_records,
    shuffle_cleanup,
    slice_batches,
    task_count,
    temporary_tables,
)

# Limits the size of the broadcast shard boundaries to 8 MB per n-gram position.
MAX_SHARDS = 2**20
# N-gram counts are pre-aggregated over this many bytes of text before the shuffle.
BLOCK_BYTES = 12 * 1024**2
_SHARD_BYTES = 16 * 1024**2
_MERGE_BATCH_ROWS = 2_000_000
# Per-shard sample size for choosing boundaries: bytes of text and approximate number of n-grams.
_SAMPLE_BYTES, _SAMPLE_GRAMS = 256 * 1024, 256
_BYTES_PER_WORD = 6

RowIterator = Iterator[dict]

_NODE_STAT_FIELDS = ("count", "children", "covered")
_PACKET_SCHEMA = pa.schema(
    {"shard": pa.int32(), "sender": pa.int32(), "packed": pa.binary()}
)
_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int32(), "nodes": pa.int64(), "size_bytes": pa.int64()}
)


@dataclass(frozen=True)
class NgramConfig:
    """Maximum n-gram order, minimum count to store, absolute discount and quantisation bits."""

    order: int = 3
    min_count: int = 2
    discount: float = 0.75
    bits: int = 10

    def __post_init__(self) -> None:
        if min(self.order, self.min_count) < 1 or not (
            0 < self.discount < 1 < self.bits <= 16
        ):
            raise ValueError(
                "order and count start at 1, discounts are below 1, bits 2 to 16"
            )

    @property
    def places(self) -> list[str]:
        """The word column names, one per n-gram position."""
        return [f"word_{position}" for position in range(self.order)]


@dataclass(frozen=True)
class Model:
    """A sharded model in ``folder``, trained on ``tokens`` tokens with ``distinct`` unique ones."""

    folder: str
    settings: NgramConfig
    tokens: int
    distinct: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Model":
        """Load a model that ``train`` wrote to ``folder``."""
        metadata = json.loads(folders.read_bytes(spark, f"{folder}/model.json"))
        settings = NgramConfig(**metadata["settings"])
        return cls(
            folders.qualify_path(spark, folder),
            settings,
            metadata["tokens"],
            metadata["distinct"],
        )

    @property
    def unknown(self) -> float:
        """The unigram probability of an out-of-vocabulary word."""
        return 1 / (self.tokens + self.distinct + 1)

    @property
    def step(self) -> float:
        """The quantisation step in log10 units, chosen so that no value exceeds the top level."""
        discount = self.settings.discount
        max_level = 2**self.settings.bits - 1
        return -log10(self.unknown * min(discount, 1 - discount)) / max_level

    def shards(self, spark: SparkSession) -> DataFrame:
        """Read each ``shard``'s first n-gram, ``load`` (training windows), node count and size."""
        return spark.read.parquet(f"{self.folder}/shards")

    def file(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/trie-{shard:07d}.arrow"


def train(
    docs: DataFrame,
    folder: str,
    settings: NgramConfig = NgramConfig(),
    shards: int | None = None,
) -> Model:
    """Count all n-grams in ``text`` and write the model to a new ``folder`` on shared storage.

    Tokens are ASCII-lowercased words plus one end token per text; a null or empty text contributes
    only the end token. Texts are never truncated, duplicate rows are each counted, and other
    columns are ignored. Empty input gives a model in which every word is unknown. All unigrams are
    stored. Higher-order n-grams below ``min_count`` are pruned but still count towards their
    context's total. The number of ``shards`` (by default one per 16 MB of text) does not affect
    scores.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    folders.make_directory(spark, folder)
    with temporary_tables(spark) as materialize, shuffle_cleanup(spark):
        boundaries = _sample_shard_boundaries(texts, settings, shards, materialize)
        scratch_dir = folders.scratch_folder(spark, "counts")
        num_shards = boundaries.shape[1]
        steps = _TrainingSteps(
            settings, spark.sparkContext.broadcast(boundaries), scratch_dir
        )

        def map_shards(
            df: DataFrame, step: Callable, schema: pa.Schema = _PACKET_SCHEMA
        ) -> DataFrame:
            return map_batches(
                repartition_by_shard(df, num_shards),
                partial(_apply_per_shard, step),
                schema,
            )

        all_shards = spark.range(num_shards).selectExpr("int(id) AS shard")
        packets = map_batches(texts, steps.count, _PACKET_SCHEMA)
        packets = packets.unionByName(all_shards, allowMissingColumns=True)
        boundary_nodes = materialize(
            map_shards(packets, steps.merge, steps.edge_schema)
        )
        totals = materialize(_aggregate_boundary_totals(boundary_nodes, settings))
        ((num_tokens, vocab_size),) = (
            totals.filter("depth = -1").select("covered", "children").collect()
        )
        model = Model(
            folders.qualify_path(spark, folder), settings, num_tokens, vocab_size
        )

        corrections = boundary_nodes.select("shard", *settings.places).join(
            totals, settings.places
        )
        requests = map_shards(corrections, steps.settle)
        responses = map_shards(requests, partial(steps.answer, model))
        shard_stats = map_shards(responses, partial(steps.build, model), _SHARD_SCHEMA)
        ranges = pa.table(
            [np.arange(num_shards), *boundaries], ["shard", *settings.places]
        )
        loads = boundary_nodes.filter("depth = -1").selectExpr("shard", "count AS load")
        index = (
            spark.createDataFrame(ranges)
            .join(loads, "shard")
            .join(shard_stats, "shard")
        )
        index.write.parquet(f"{folder}/shards")
    folders.remove_owned_directory(spark, scratch_dir)
    folders.write_bytes(
        spark, f"{folder}/model.json", json.dumps(asdict(model)).encode()
    )
    return model


def _sample_shard_boundaries(
    texts: DataFrame, settings: NgramConfig, shards: int | None, materialize: Callable
) -> np.ndarray:
    """Return the first n-gram of each shard, with one row of word hashes per position.

    Boundaries are estimated from a sample, as in a distributed sort. Sampling only affects which
    shard counts an n-gram, never whether it is counted.
    """

    def sample_ngrams(batches: Batches) -> Iterator[dict]:
        for block in slice_batches(batches, limit=BLOCK_BYTES):
            grams, _ = Grams.of_texts(block["text"], settings.order)[0].counted()
            yield dict(
                zip(settings.places, grams.words[grams.codes[:, ::stride]], strict=True)
            )

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = min(task_count(texts.sparkSession), total_bytes // _SAMPLE_BYTES)
    shards = min(shards or max(total_bytes // _SHARD_BYTES, parallelism, 1), MAX_SHARDS)
    stride = (
        min(total_bytes // shards, _SAMPLE_BYTES) // (_SAMPLE_GRAMS * _BYTES_PER_WORD)
        + 1
    )
    boundaries = [(PAST,) * settings.order]
    if shards > 1:
        sampled_texts = texts.sample(
            min(shards * _SAMPLE_BYTES / max(total_bytes, 1), 1.0), seed=0
        )
        schema = pa.schema(dict.fromkeys(settings.places, pa.int64()))
        sample = materialize(map_batches(sampled_texts, sample_ngrams, schema))
        interval = sample.count() // shards + 1
        # The lower 33 bits of these IDs are the row index within a partition.
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        numbered = sample.orderBy(*settings.places).withColumn("place", row_index)
        boundaries += (
            numbered.filter(F.col("place") % interval == 0).drop("place").collect()[1:]
        )
    return np.array(sorted(set(map(tuple, boundaries))), np.int64).T


def _aggregate_boundary_totals(
    boundary_nodes: DataFrame, settings: NgramConfig
) -> DataFrame:
    """Sum boundary node statistics across shards, adding children that are boundary nodes too.

    The root is a boundary node of depth -1 shared by all shards. Its children are the words and
    the end token.
    """
    keys = ["depth", *settings.places]
    sums = [F.sum(name).alias(name) for name in _NODE_STAT_FIELDS]
    summed = boundary_nodes.groupBy(*keys).agg(*sums)
    is_child = f"depth = 0 AND word_0 <> {START} OR depth > 0 AND count >= {settings.min_count}"
    parent_increments = summed.filter(is_child).selectExpr(
        "depth - 1 AS depth",
        *(
            f"if(depth = {n}, {PAST}, {word}) AS {word}"
            for n, word in enumerate(settings.places)
        ),
        "1L AS children",
        "count AS covered",
    )
    return (
        summed.unionByName(parent_increments, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sums)
    )


def _apply_per_shard(step: Callable, batches: Batches) -> Iterator[dict]:
    for shard, rows in groupby(iter_records(batches), itemgetter("shard")):
        yield from step(shard, rows)


@dataclass(frozen=True)
class _TrainingSteps:
    """Executor-side training steps, in order. Nodes are saved to ``scratch`` between steps."""

    settings: NgramConfig
    firsts: Broadcast
    scratch: str

    @property
    def edge_schema(self) -> pa.Schema:
        int_fields = dict.fromkeys(
            ["depth", *self.settings.places, *_NODE_STAT_FIELDS], pa.int64()
        )
        return pa.schema({"shard": pa.int32()} | int_fields)

    def count(self, batches: Batches) -> Iterator[dict]:
        """Count the distinct n-gram windows in each block of texts and route them to shards."""
        for block in slice_batches(batches, limit=BLOCK_BYTES):
            grams, counts = Grams.of_texts(block["text"], self.settings.order)[
                0
            ].counted()
            ranges = grams.by_range(self.firsts.value)
            packets = [
                (shard, None, grams.take(rows).pack(counts[rows]))
                for shard, rows in ranges
            ]
            yield rows_to_columns(packets, _PACKET_SCHEMA)

    def merge(self, shard: int, packets: RowIterator) -> Iterator[dict]:
        """Aggregate a shard's windows into nodes and emit partial boundary node statistics."""
        order = self.settings.order
        # Include both boundary n-grams with count 0, so that a boundary node exists in every shard
        # that a query with that context can be routed to.
        grams = Grams.of_words(self.firsts.value[:, shard : shard + 2])
        counts = np.zeros(grams.codes.shape[1], np.int64)
        unpacked = (
            Grams.unpack(packet["packed"], order)
            for packet in packets
            if packet["packed"]
        )
        for parts in batch_by_weight(
            unpacked, lambda part: part[0].codes.shape[1], _MERGE_BATCH_ROWS
        ):
            counts = np.concatenate(
                [counts, *(part_counts for _, (part_counts,) in parts)]
            )
            grams = Grams.joined([grams, *(part for part, _ in parts)])
            parts.clear()
            grams, counts = grams.counted(counts)
        nodes, is_boundary = Nodes.of_windows(grams, counts, self.settings.min_count)
        nodes.write(self._file("counted", shard))

        words, codes = nodes.grams
        interior_counts = nodes.figures[
            0, ~is_boundary & (nodes.depths == 0) & (words[codes[0]] != START)
        ]
        root = [
            -1,
            *[PAST] * order,
            counts.sum(),
            len(interior_counts),
            interior_counts.sum(),
        ]
        boundary_nodes = np.vstack([nodes.depths, words[codes], nodes.figures])[
            :, is_boundary
        ]
        yield rows_to_columns(
            [(shard, *node) for node in [root, *boundary_nodes.T]], self.edge_schema
        )

    def settle(self, shard: int, boundary_rows: RowIterator) -> Iterator[dict]:
        """Apply global boundary totals and request interpolation terms for all distinct suffixes."""
        order = self.settings.order
        columns = [*self.settings.places, *_NODE_STAT_FIELDS]
        boundary_rows = [
            [row[name] for name in columns]
            for row in boundary_rows
            if row["depth"] >= 0
        ]
        words, stats = np.split(
            np.array(boundary_rows, np.int64).reshape(-1, len(columns)).T, [order]
        )
        nodes = Nodes.read(self._file("counted", shard), order)
        nodes = nodes.settled(Grams.of_words(words), stats, self.settings.min_count)
        nodes.write(self._file("settled", shard))

        suffixes, _ = nodes.endings().counted()
        # Every shard sends itself a request, so that shards without suffixes are still built.
        requests = {shard: np.zeros(0, int)} | dict(
            suffixes.by_range(self.firsts.value)
        )
        packets = [
            (target, shard, suffixes.take(rows).pack())
            for target, rows in requests.items()
        ]
        yield rows_to_columns(packets, _PACKET_SCHEMA)

    def answer(self, model: Model, shard: int, packets: RowIterator) -> Iterator[dict]:
        """Return interpolation terms in request order, to avoid shuffling the n-grams again."""
        order = self.settings.order
        nodes = Nodes.read(self._file("settled", shard), order)
        terms = nodes.terms(self.settings.discount, model.unknown).view(np.int64)
        requests = (
            (row["sender"], Grams.unpack(row["packed"], order)[0]) for row in packets
        )
        for request_batch in batch_by_weight(
            requests, lambda request: request[1].codes.shape[1], _MERGE_BATCH_ROWS
        ):
            senders, requested = zip(*request_batch, strict=True)
            split_points = lengths_to_offsets(
                [grams.codes.shape[1] for grams in requested]
            )[1:-1]
            responses = map(
                as_planes,
                np.hsplit(terms[:, nodes.grams.places_of(*requested)], split_points),
            )
            yield {
                "shard": senders,
                "sender": [shard] * len(senders),
                "packed": list(responses),
            }

    def build(self, model: Model, shard: int, packets: RowIterator) -> Iterator[dict]:
        """Smooth, quantise and write a shard. All shards use the same quantisation step."""
        discount = self.settings.discount
        nodes = Nodes.read(self._file("settled", shard), self.settings.order)
        responses = (
            decode_byte_planes(row["packed"])
            for row in sorted(packets, key=itemgetter("sender"))
        )
        terms = np.hstack([np.stack(list(part)) for part in responses])
        suffixes = nodes.endings()
        terms = terms.view(float)[:, suffixes.counted()[0].places_of(suffixes)]
        lower_order_probs = nodes.shorter_chances(terms, model.unknown)
        discounted, weight = nodes.terms(discount, model.unknown)
        values = np.stack(
            [
                discounted + weight * lower_order_probs,
                lower_order_probs,
                nodes.backoffs(discount),
            ]
        )
        quantised = np.rint(-np.log10(values) / model.step).astype(np.int64)

        words, codes = nodes.grams
        rows_by_depth = [
            np.flatnonzero(nodes.depths == depth) for depth in range(len(codes))
        ]
        levels = [
            TrieLevel(codes[: n + 1, rows], quantised[:, rows])
            for n, rows in enumerate(rows_by_depth)
        ]
        counts = nodes.figures[0, rows_by_depth[0]]
        size_bytes = write_trie(
            model.file(shard), words, levels, counts, self.settings.bits
        )
        yield rows_to_columns([(shard, len(nodes.depths), size_bytes)], _SHARD_SCHEMA)

    def _file(self, state: str, shard: int) -> str:
        return f"{self.scratch}/{state}-{shard}"
