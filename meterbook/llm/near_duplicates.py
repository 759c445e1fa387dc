"""Near-duplicate detection with MinHash LSH, Bayesian candidate pruning and exact verification.

1. Rows with the same shingle set collapse into one node, so exact duplicates add no further work.
2. Nodes that share an LSH band are candidates. A cluster of near duplicates produces redundant
   bands, so bands with the same minimum node ID are merged into one bucket.
3. Each task processes tiles: a whole bucket, or a size-bounded block of a large one. It emits a
   spanning forest of each tile's verified edges, never all pairs.
4. Blocks of different buckets overlap, so large clusters are mostly connected after this pass.
   Nodes still outside their bucket's largest component are compared with the whole bucket, block
   by block, except for pairs ruled out by a prefix filter on rare shingles. The filter avoids
   comparing texts that only share boilerplate.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.components import connected_components
from meterbook.llm.minhash import (
    CandidateGroup,
    SimilarityConfig,
    truncate_signatures,
    compute_shingle_sets,
    compute_signatures,
)
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    rows_to_columns,
    repartition_and_sort,
    map_batches,
    aggregate_for_skew_join,
    iter_records,
    row_key,
    slice_batches,
    unused_column_name,
    store,
    temporary_tables,
)

MaterializeFn = Callable[[DataFrame], DataFrame]

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.binary(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_SHINGLE_SCHEMA = pa.schema(
    dict.fromkeys(["node", "component", "size", "shingle"], pa.int64())
)
_SLICE_BYTES = 1024**2
_TILE_KEYS = ("bucket", "low", "high")
# A node's weight is its shingle count. This floor limits the number of nodes per block.
_MIN_WEIGHT = 2048
# With two key columns, this many rows make a broadcast table of about 50 MB.
_MAX_BROADCAST_ROWS = 500_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_weight: int = 400_000,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``is_keeper`` for each row.
    Two texts are linked if the Jaccard similarity of their word shingles (ASCII-lowercased) meets
    the threshold. ``component_id`` is the smallest ``doc_id`` in the row's component, and
    ``is_keeper`` marks the component's representative document. ``block_weight`` limits the number
    of shingles a task holds in memory and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Null IDs sort last. Rows
    that share an ID are matched on their own text, and ties for representative are broken by
    ``row_key``; identical rows get the same result. Long texts are never truncated, empty input
    returns no rows, and other columns are ignored.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )
    with temporary_tables(docs.sparkSession) as materialize:
        sketches = map_batches(
            texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA
        )
        sketches = materialize(
            sketches.withColumn("node", F.monotonically_increasing_id())
        )
        # Sort key for choosing each component's representative row.
        rank = F.expr("(doc_id IS NULL AS lacks_id, doc_id, row_key)")
        sketches = sketches.withColumn("rank", rank)
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.expr("min((rank, node, n_shingles, bands)) AS first"))
            .select("fingerprint", "first.*")
        )
        members = materialize(_assign_lsh_buckets(nodes, block_weight, materialize))
        candidate_keys = materialize(
            nodes.select("rank.row_key", "node").join(members, "node", "left_semi")
        )
        # Materialize only the texts that have candidate matches.
        node_texts = texts.join(_broadcast_if_small(candidate_keys), "row_key").select(
            "node", "text"
        )
        node_texts = materialize(node_texts.dropDuplicates(["node"]))

        bucket_weights = members.groupBy("bucket").agg(F.sum("weight").alias("total"))
        oversized_buckets = materialize(
            bucket_weights.filter(F.col("total") > block_weight)
        )
        members = members.join(_broadcast_if_small(oversized_buckets), "bucket", "left")
        links = _links_in(_blocks(members, block_weight), node_texts, similarity)
        components = connected_components(links)
        if not oversized_buckets.isEmpty():
            unresolved = _find_unresolved_members(
                members.filter("total IS NOT NULL"), components, materialize
            )
            candidates = materialize(
                _apply_prefix_filter(unresolved, node_texts, similarity, materialize)
            )
            links = _links_in(
                _build_cross_block_tiles(candidates, block_weight, materialize),
                node_texts,
                similarity,
            )
            components = connected_components(components.union(links))

        labelled = _join_component_labels(nodes, components)
        keepers = aggregate_for_skew_join(
            labelled, "component", F.min("rank").alias("keeper")
        )
        keeper_by_fingerprint = labelled.join(keepers, "component").select(
            "fingerprint", "keeper"
        )
        return store(
            sketches.join(keeper_by_fingerprint, "fingerprint", "left").selectExpr(
                *("doc_id", "row_key", "n_shingles"),
                "ifnull(keeper, rank).doc_id AS component_id",
                "ifnull(keeper, rank).row_key = row_key AS is_keeper",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return one unmodified row for each component found by ``find_near_duplicates``."""
    key_col = unused_column_name(docs, "row_key")
    keepers = find_near_duplicates(docs, similarity).filter("is_keeper")
    key_counts = store(keepers.groupBy(F.col("row_key").alias(key_col)).count())
    keyed_docs = docs.withColumn(key_col, row_key())
    duplicate_keys = key_counts.filter("count > 1").select(key_col)
    deduplicated = keyed_docs.join(
        key_counts.filter("count = 1").select(key_col), key_col, "left_semi"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_keys, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
            ],
            "bands": list(similarity.band_keys(compute_signatures(shingle_sets))),
        }


def _assign_lsh_buckets(
    nodes: DataFrame, block_weight: int, materialize: MaterializeFn
) -> DataFrame:
    """Return the ``node`` and ``weight`` of every member of each LSH ``bucket``."""
    # Cap the weight so that any two texts fit in one block, regardless of length.
    weight = F.expr(
        f"least(greatest(n_shingles, {_MIN_WEIGHT}), {block_weight // 2}) AS weight"
    )
    node_bands = nodes.select("node", weight, F.explode("bands").alias("band"))
    bands = node_bands.groupBy("band").agg(
        F.min("node").alias("bucket"), F.count("*").alias("size")
    )
    shared_bands = materialize(bands.filter("size > 1").drop("size"))
    return (
        node_bands.join(_broadcast_if_small(shared_bands), "band")
        .drop("band")
        .distinct()
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with few rows; larger ones use a shuffle join."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else materialized_df
    )


def _join_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _assign_block(count: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), count)


def _blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each bucket into blocks and return one tile per block."""
    block = _assign_block(F.ceil(F.ifnull("total", F.lit(1)) / block_weight))
    block_cols = [block.alias(name) for name in ("low", "high", "block")]
    return members.select(
        "bucket", *block_cols, "node", F.col("node").alias("component")
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return members of multi-component buckets; ``in_core`` marks the largest component."""
    labelled = _join_component_labels(members, components)
    component_weights = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    cores = component_weights.groupBy("bucket").agg(
        F.expr("max((weight, component)).component AS core"),
        F.count("*").alias("parts"),
    )
    unresolved_buckets = _broadcast_if_small(
        materialize(cores.filter("parts > 1").drop("parts"))
    )
    columns = "bucket", "node", "component", "weight", "component = core AS in_core"
    return materialize(labelled.join(unresolved_buckets, "bucket").selectExpr(*columns))


def _apply_prefix_filter(
    members: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the members that could match another component, with an ``is_close`` flag.

    The prefix filter treats shingles found in only one component as the rarest. Such shingles in
    either text lower a pair's similarity, so a text with more than the threshold allows is dropped.
    In any matching pair, at least one text ``is_close``: it has at most half the allowed number.
    """
    texts = node_texts.join(members.select("node", "component").distinct(), "node")
    shingles = map_batches(
        texts, partial(_explode_shingles, similarity), _SHINGLE_SCHEMA
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_common")
    )
    common_shingles = _broadcast_if_small(
        materialize(shingle_flags.filter("is_common").select("shingle"))
    )
    budget_expr = f"count * {100 - similarity.percent}"
    rare_expr = f"(size - count) * {similarity.percent}"
    common_counts = (
        shingles.join(common_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    candidates = common_counts.filter(f"{rare_expr} <= {budget_expr}")
    return members.join(
        candidates.selectExpr("node", f"2 * {rare_expr} <= {budget_expr} AS is_close"),
        "node",
    )


def _explode_shingles(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        id_columns = {
            name: batch[name].to_numpy().repeat(sizes) for name in ("node", "component")
        }
        yield id_columns | {
            "size": sizes.repeat(sizes),
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }


def _build_cross_block_tiles(
    members: DataFrame, block_weight: int, materialize: MaterializeFn
) -> DataFrame:
    """Build tiles covering each bucket's pairs that include a close member and a non-core member.

    Members fall into four kinds, whose blocks are numbered in this order: (0) close non-core,
    (1) other non-core, (2) close core and (3) other core. Kind 0 is compared with every kind, and
    kind 1 with kind 2.
    """
    classified = members.withColumn(
        "kind", F.expr("2 * int(in_core) + int(NOT is_close)")
    )
    block_counts = [
        F.ceil(F.expr(f"sum(if(kind = {n}, weight, 0))") / block_weight)
        for n in range(4)
    ]
    bounds = F.array(*accumulate(block_counts, initial=F.lit(0))).alias("bounds")
    bucket_bounds = _broadcast_if_small(
        materialize(classified.groupBy("bucket").agg(bounds))
    )
    start = F.expr("bounds[kind]")
    end = F.expr("bounds[kind + 1]")
    return (
        classified.join(bucket_bounds, "bucket")
        .withColumn("block", start + _assign_block(end - start))
        .withColumn(
            "met", F.explode(F.lit([[0, 1, 2, 3], [0, 2], [0, 1], [0]])[F.col("kind")])
        )
        .filter("bounds[met] < bounds[met + 1]")
        .withColumn(
            "partner", F.expr("explode(sequence(bounds[met], bounds[met + 1] - 1))")
        )
        .selectExpr(
            *(
                "bucket",
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
            ),
            *("block", "node", "component"),
        )
    )


def _links_in(
    tiles: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tile_texts = tiles.join(node_texts, "node").drop("node")
    return map_batches(
        repartition_and_sort(tile_texts, *_TILE_KEYS),
        partial(_find_similar_pairs, similarity),
        _LINK_SCHEMA,
    )


def _find_similar_pairs(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[dict]:
    tiles = (
        list(tile)
        for _, tile in groupby(iter_records(batches), itemgetter(*_TILE_KEYS))
    )
    # Most tiles are tiny, so compute signatures for several at once.
    for tile_batch in batch_by_weight(
        tiles, lambda tile: sum(len(row["text"]) for row in tile), _SLICE_BYTES
    ):
        texts = pa.array(
            [row["text"] for tile in tile_batch for row in tile], pa.large_string()
        )
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        signatures = truncate_signatures(compute_signatures(shingle_sets))
        links = []
        start = 0
        for tile in tile_batch:
            labels, blocks = np.array(
                [(row["component"], row["block"]) for row in tile]
            ).T
            sides = (
                np.arange(len(tile)) if tile[0]["low"] == tile[0]["high"] else blocks
            )
            tile_slice = slice(start, start + len(tile))
            start = start + len(tile)
            links += CandidateGroup(
                shingle_sets[tile_slice], signatures[tile_slice], similarity
            ).spanning_links(labels, sides)
        yield rows_to_columns(links, _LINK_SCHEMA)
