"""Token alignment between two tokenizers, A and B, for cross-tokenizer model distillation.

Two tokens are linked if their byte ranges overlap, and a group ends at every token boundary shared
by both tokenizers. Both are found by a two-pointer merge of the sorted end offsets. The merge is
vectorized over a batch: one array holds every document's pointers, and each step advances them all.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
)
from meterbook.llm.tasks import (
    add_batch_columns,
    aggregate_for_skew_join,
    split_by_weight,
    unused_column_name,
    store,
)
from meterbook.llm.vocabularies import (
    EncodedTexts,
    Vocabulary,
    VocabularyFile,
    open_vocabulary,
    pre_tokenize,
)
from meterbook.llm.words import from_utf8_buffers, to_utf8_buffers

ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64())
    | {
        "groups": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "pair_links": pa.list_(pa.int32()),
    }
)
TOKEN_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["ids_a", "ids_b", "at_a", "at_b", "overlaps", "cuts"], pa.list_(pa.int32())
    )
)
SUPPORT_SCHEMA = pa.schema({"n_best": pa.int64(), "count_sum": pa.int64()})

# A pair is packed into one integer: the B id in the low ID_BITS bits and the A id above it.
ID_BITS = 20
# Counts for this many pairs take 34 MB. Larger tables are joined instead of broadcast.
MAX_BROADCAST_PAIRS = 2_000_000
# Words are deduplicated per block of text, and each block is merged in batches sized by token count.
_BLOCK_BYTES = 16 * 1024**2
_MERGE_BATCH_TOKENS = 1_000_000
# Both tokenizers split at word boundaries, so a long document can be divided into lanes (segments
# merged in parallel) and does not become a straggler.
_LANE_WORDS = 256


class TokenBatch(NamedTuple):
    """One tokenizer's batch: token ``ids``, their end byte offsets (``ends``) and lane offsets."""

    ids: np.ndarray
    ends: np.ndarray
    lanes: np.ndarray


class TokenLinks(NamedTuple):
    """Indices of linked A and B tokens in text order, and whether each link ends a group."""

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray


def align_tokens(
    docs: DataFrame, vocab_path_a: str, vocab_path_b: str, *, with_links: bool = False
) -> DataFrame:
    """Tokenize each ``text``, prefixed with a space, with two vocabularies and add alignment columns.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts. ``groups`` lists the token ids by
    group, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the sorted distinct linked id pairs, and
    ``pair_links`` the number of links for each. Special token strings are treated as plain text.

    ``with_links`` adds the six array columns that a training step needs to map values between
    tokenizations. ``ids_a`` and ``ids_b`` are the token ids. For each link in text order, ``at_a``
    and ``at_b`` are zero-based indices into those arrays, and ``overlaps`` is the overlap in bytes.
    ``cuts`` holds the end byte offset of each group, including the leading space.

    A text that is null, empty or does not round-trip through both tokenizers has no tokens and gets
    zeros, an empty string and empty arrays. Each row is aligned independently and in full, including
    duplicates. Existing columns with the output names are replaced; empty input gives empty output.
    """
    vocab_files = VocabularyFile.read(vocab_path_a), VocabularyFile.read(vocab_path_b)
    if max(len(open_vocabulary(file).spellings) for file in vocab_files) > 2**ID_BITS:
        raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")
    broadcast_files = docs.sparkSession.sparkContext.broadcast(vocab_files)
    schema = (
        pa.unify_schemas([ALIGNMENT_SCHEMA, TOKEN_LINKS_SCHEMA])
        if with_links
        else ALIGNMENT_SCHEMA
    )
    align_batch = partial(_align_texts, broadcast_files, with_links=with_links)
    return add_batch_columns(docs, F.col("text"), align_batch, schema)


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked ``pair`` with its ``a_id``, ``b_id`` and row count (``documents``).

    ``is_best`` flags the most frequent pair for each A id, including ties. Duplicate rows are
    counted separately. Counts are partially aggregated in each task before the shuffle.
    """
    pair_counts = (
        aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    )
    counts = store(
        pair_counts.selectExpr(
            "pair",
            f"int(pair >> {ID_BITS}) AS a_id",
            f"int(pair % {2**ID_BITS}) AS b_id",
            "count AS documents",
        )
    )
    max_counts = aggregate_for_skew_join(
        counts, "a_id", F.max("documents").alias("highest")
    )
    joined = counts.join(max_counts, "a_id")
    return joined.selectExpr(*counts.columns, "documents = highest AS is_best")


def add_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add each row's number of best-pair links (``n_best``) and pair count total (``count_sum``).

    ``counts`` is the output of ``count_token_pairs`` for this or another dataset. Missing pairs
    count as 0, and rows without links get zeros. The result is the same whether the counts are
    broadcast or joined. Existing columns with the output names are replaced.
    """
    counts = store(counts.select("pair", "documents", "is_best"))
    if counts.count() > max_broadcast_pairs:
        return _add_link_support_by_join(aligned.drop(*SUPPORT_SCHEMA.names), counts)
    columns = [column.to_numpy() for column in counts.toArrow().sort_by("pair").columns]
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(columns)
    links = F.struct("pairs", "pair_links")
    return add_batch_columns(
        aligned, links, partial(_compute_link_support, broadcast_counts), SUPPORT_SCHEMA
    )


def link_tokens(a: TokenBatch, b: TokenBatch) -> TokenLinks:
    """Link overlapping tokens in all lanes at once. Both sides of a lane must cover the same bytes.

    At each step, every lane emits a link between its two current tokens and advances past the one
    that ends first, or past both at a group boundary. Finished lanes are dropped from the state.
    """
    # The sum of a lane's two pointers increases at every step, so it indexes the links in text order.
    linked_a = np.full(len(a.ids) + len(b.ids), -1)
    is_cut = np.zeros(len(linked_a), bool)
    state = np.stack([a.lanes[:-1], b.lanes[:-1], a.lanes[1:]])
    while True:
        if not (active := state[0] < state[2]).all():
            state = state.compress(active, axis=1)
        if not state.size:
            break
        index_a, index_b, _ = state
        end_diff = a.ends[index_a] - b.ends[index_b]
        slot = index_a + index_b
        linked_a[slot], is_cut[slot] = index_a, end_diff == 0
        index_a += end_diff <= 0
        index_b += end_diff >= 0
    slots = np.flatnonzero(linked_a >= 0)
    index_a = linked_a[slots]
    return TokenLinks(index_a, slots - index_a, is_cut[slots])


def _align_texts(
    vocab_files: Broadcast, texts: pa.Array, with_links: bool = False
) -> Iterator[dict]:
    vocab_a, vocab_b = map(open_vocabulary, vocab_files.value)
    for start, end in split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, _BLOCK_BYTES
    ):
        yield from _align_block(vocab_a, vocab_b, texts[start:end], with_links)


def _align_block(
    vocab_a: Vocabulary, vocab_b: Vocabulary, texts: pa.Array, with_links: bool
) -> Iterator[dict]:
    dict_array, offsets = pre_tokenize(texts, vocab_a.by_words and vocab_b.by_words)
    encoded_a = vocab_a.encode(dict_array.dictionary)
    encoded_b = vocab_b.encode(dict_array.dictionary)
    word_ids = dict_array.indices.to_numpy()
    counts = np.diff(offsets)
    is_lossless = (
        segment_sums(~(encoded_a.faithful & encoded_b.faithful)[word_ids], offsets) == 0
    )
    word_ids = word_ids[is_lossless.repeat(counts)]
    offsets = lengths_to_offsets(counts * is_lossless)

    token_counts = segment_sums(
        np.diff(encoded_a.bounds + encoded_b.bounds)[word_ids], offsets
    )
    for start, end in split_by_weight(token_counts + 1, _MERGE_BATCH_TOKENS):
        batch_words = word_ids[offsets[start] : offsets[end]]
        doc_offsets = offsets[start : end + 1] - offsets[start]
        lanes = np.union1d(doc_offsets, np.arange(0, len(batch_words), _LANE_WORDS))
        tokens = _gather_tokens(vocab_a, encoded_a, batch_words, lanes), _gather_tokens(
            vocab_b, encoded_b, batch_words, lanes
        )
        alignment = *tokens, link_tokens(*tokens), np.searchsorted(lanes, doc_offsets)
        columns = _build_alignment_columns(
            *alignment, max(len(vocab_a.spellings), len(vocab_b.spellings))
        )
        yield columns | _build_link_columns(*alignment) if with_links else columns


def _gather_tokens(
    vocab: Vocabulary, encoded: EncodedTexts, word_ids: np.ndarray, lanes: np.ndarray
) -> TokenBatch:
    """Gather the tokens of a word sequence, converting ``lanes`` from word to token offsets."""
    starts = encoded.bounds[word_ids]
    counts = encoded.bounds[word_ids + 1] - starts
    ids = encoded.ids[concat_ranges(starts, counts)]
    return TokenBatch(
        ids, np.cumsum(vocab.widths[ids]), lengths_to_offsets(counts)[lanes]
    )


def _build_alignment_columns(
    a: TokenBatch,
    b: TokenBatch,
    links: TokenLinks,
    first_lanes: np.ndarray,
    vocab_size: int,
) -> dict:
    """Build the alignment columns for the documents that start at ``first_lanes``."""
    offsets_a = a.lanes[first_lanes]
    offsets_b = b.lanes[first_lanes]
    link_offsets = np.searchsorted(links.a, offsets_a)
    keys = (np.arange(len(link_offsets) - 1) << 2 * ID_BITS).repeat(
        np.diff(link_offsets)
    )
    keys |= a.ids[links.a].astype(np.int64) << ID_BITS | b.ids[links.b]
    keys.sort()
    run_starts = find_run_starts(keys)
    to_list_array = partial(
        pa.ListArray.from_arrays, np.searchsorted(run_starts, link_offsets)
    )
    return {
        "n_a": np.diff(offsets_a),
        "n_b": np.diff(offsets_b),
        "n_groups": segment_sums(links.is_cut, link_offsets),
        "n_links": np.diff(link_offsets),
        "groups": _format_groups(
            a.ids, b.ids, links, offsets_a + offsets_b, vocab_size
        ),
        "pairs": to_list_array(keys[run_starts] & (1 << 2 * ID_BITS) - 1),
        "pair_links": to_list_array(
            np.diff(run_starts, append=len(keys)).astype(np.int32)
        ),
    }


def _build_link_columns(
    a: TokenBatch, b: TokenBatch, links: TokenLinks, first_lanes: np.ndarray
) -> dict:
    """Build the token, link and cut columns, with positions relative to each document's start."""

    def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

    offsets_a = a.lanes[first_lanes]
    offsets_b = b.lanes[first_lanes]
    link_offsets = np.searchsorted(links.a, offsets_a)
    doc_indices = np.arange(len(link_offsets) - 1).repeat(np.diff(link_offsets))
    # Links cover contiguous byte ranges: each starts where the previous one ends.
    byte_offsets = np.append(0, np.minimum(a.ends[links.a], b.ends[links.b]))
    ends = byte_offsets[1:] - byte_offsets[link_offsets][doc_indices]
    return {
        "ids_a": to_list_array(offsets_a, a.ids),
        "ids_b": to_list_array(offsets_b, b.ids),
        "at_a": to_list_array(link_offsets, links.a - offsets_a[doc_indices]),
        "at_b": to_list_array(link_offsets, links.b - offsets_b[doc_indices]),
        "overlaps": to_list_array(link_offsets, np.diff(byte_offsets)),
        "cuts": to_list_array(
            lengths_to_offsets(links.is_cut)[link_offsets], ends[links.is_cut]
        ),
    }


@lru_cache(maxsize=2)
def _build_id_strings(vocab_size: int) -> pa.Array:
    """Build a lookup table with three decimal strings per id, ending in ``,``, ``|`` and ``;``."""
    return pa.array(
        [f"{n}{delimiter}" for n in range(vocab_size) for delimiter in ",|;"],
        pa.large_binary(),
    )


def _format_groups(
    ids_a: np.ndarray,
    ids_b: np.ndarray,
    links: TokenLinks,
    doc_offsets: np.ndarray,
    vocab_size: int,
) -> pa.Array:
    last_a = links.a[links.is_cut]
    last_b = links.b[links.is_cut]
    codes_a, codes_b = 3 * ids_a, 3 * ids_b
    codes_a[last_a] += 1
    codes_b[last_b] += 2
    group_sizes = np.stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)], axis=1
    )
    from_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
    codes = np.empty(len(from_a), np.int32)
    codes[np.flatnonzero(from_a)], codes[np.flatnonzero(~from_a)] = codes_a, codes_b
    data, offsets = to_utf8_buffers(_build_id_strings(vocab_size).take(codes))
    return pc.binary_slice(from_utf8_buffers(data, offsets[doc_offsets]), 0, -1).cast(
        pa.string()
    )


def _compute_link_support(counts: Broadcast, rows: pa.StructArray) -> Iterator[dict]:
    known_pairs, doc_counts, is_best = counts.value
    sizes = rows.field("pairs").value_lengths().fill_null(0).to_numpy()
    for start, end in split_by_weight(sizes + 1, _MERGE_BATCH_TOKENS):
        pairs, link_counts = (
            column.flatten().to_numpy() for column in rows[start:end].flatten()
        )
        found, indices = lookup_sorted(known_pairs, pairs)
        offsets = lengths_to_offsets(found)[lengths_to_offsets(sizes[start:end])]
        yield {
            "n_best": segment_sums(link_counts[found] * is_best[indices], offsets),
            "count_sum": segment_sums(
                link_counts[found] * doc_counts[indices], offsets
            ),
        }


def _add_link_support_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add link support with a join. Pairs are unique per row; AQE handles skew from common pairs."""
    row_id_col = unused_column_name(aligned, "row")
    indexed = store(aligned.withColumn(row_id_col, F.monotonically_increasing_id()))
    sums = (
        indexed.select(row_id_col, F.inline(F.arrays_zip("pairs", "pair_links")))
        .join(counts, F.col("pairs") == F.col("pair"))
        .groupBy(row_id_col)
        .agg(
            F.expr("sum(if(is_best, pair_links, 0)) AS n_best"),
            F.expr("sum(pair_links * documents) AS count_sum"),
        )
    )
    zero_filled = {name: F.ifnull(name, F.lit(0)) for name in SUPPORT_SCHEMA.names}
    return (
        indexed.join(sums, row_id_col, "left").drop(row_id_col).withColumns(zero_filled)
    )
