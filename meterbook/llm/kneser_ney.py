"""Per-language interpolated modified Kneser-Ney bigram model (Chen and Goodman, 1998).

Spark counts bigrams over the whole corpus. Words and bigrams are keyed by 64-bit hashes and
hash-partitioned into shards. The model is a directory of these shards for each language, and the
number of word shards and bigram shards grows with the corpus.

A bigram's log probability is the sum of its context's log backoff weight, its next word's
lower-order log probability, and a gain if the bigram is stored. Scoring can therefore look up each
text's words and bigrams independently, and no task needs more than one shard at a time. Keys are
shuffled in compressed packets rather than one per row.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import make_directory, qualify_path
from meterbook.llm.arrays import (
    partition_by_shard,
    delta_encode,
    lookup_sorted,
    argsort_by_high_bits,
    pack,
    find_run_starts,
    splitmix64,
    unpack,
)
from meterbook.llm.files import creating, exists, open_input_file
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    rows_to_columns,
    repartition_and_sort,
    map_batches,
    iter_records,
    shuffle_cleanup,
    shard_count,
    slice_batches,
    store,
    temporary_tables,
)
from meterbook.llm.words import word_hashes

# Sentinel token marking both the start and the end of a text.
_BOUNDARY_TOKEN = 0
_MIN_WORD_SHARDS = 16
_SHARDS_PER_WORD_SHARD = 8
_MIN_SHARDS = 32
_SHARD_BYTES = 32 * 1024**2
_BLOCK_BYTES = 16 * 1024**2
_MERGE_BATCH_ROWS = 2_000_000
_MIN_PACKET_SIZE = 256

_PACKET_SCHEMA = pa.schema(
    {"language": pa.string(), "shard": pa.int32(), "packed": pa.binary()}
)
_REQUEST_SCHEMA = _PACKET_SCHEMA.append(pa.field("salt", pa.int64()))
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {"text_key": pa.int64(), "log_chance": pa.float64(), "n_bigrams": pa.int64()}
)
_LANGUAGE_SCHEMA = pa.schema({"language": pa.string(), "n_bigrams": pa.int64()})
# Per-word statistics. As a context: total bigram count, and the number of distinct bigrams seen
# 1, 2, 3, 4 and 5+ times. As a next word: the continuation count (number of distinct contexts).
_WORD_STAT_FIELDS = (
    "total",
    "once",
    "twice",
    "thrice",
    "four_times",
    "often",
    "contexts",
)


@dataclass(frozen=True)
class Model:
    """A stored model's location, shard count and bigram pruning threshold."""

    folder: str
    shards: int
    min_count: int

    @property
    def word_shards(self) -> int:
        """Number of word shards per language."""
        return max(self.shards // _SHARDS_PER_WORD_SHARD, _MIN_WORD_SHARDS)

    def write(self, language: str, component: str, shard: int, packed: bytes) -> None:
        """Write one shard of a component of a language's model."""
        with creating(self._file(language, component, shard)) as sink:
            sink.write(packed)

    def read(self, language: str, component: str, shard: int) -> bytes | None:
        """Return a shard's bytes, or None if no data was written to that shard."""
        if not exists(self._file(language, component, shard)):
            return None
        with open_input_file(self._file(language, component, shard)) as source:
            return source.read()

    def _file(self, language: str, component: str, shard: int) -> str:
        return f"{self.folder}/{language}-{component}-{shard}.bin"


def _language_key() -> Column:
    """Return a filename-safe key for each value of ``lang``, including null."""
    return F.md5(F.expr("concat_ws(':', 'lang', lang)")).alias("language")


def text_key() -> Column:
    """Return the hash of ``lang`` and ``text`` used as the join key for scores."""
    return F.xxhash64(F.col("lang").isNull(), "lang", "text")


def train(
    docs: DataFrame,
    folder: str,
    min_count: int = 2,
    shards: int | None = None,
    passes: int = 3,
) -> Model:
    """Count all bigrams per ``lang`` and write the model to a new ``folder``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Bigrams seen fewer than ``min_count``
    times contribute to all statistics but are not stored; their entire probability mass goes to
    the lower order. A null ``lang`` is its own language, and a null text has no words. Each pass
    counts a subset of the shards, which reduces peak shuffle disk usage.
    """
    if not 1 <= min_count <= 5:
        raise ValueError("min_count must be from 1 to 5")
    spark = docs.sparkSession
    make_directory(spark, folder)
    shards = shards or max(shard_count(docs, _SHARD_BYTES), _MIN_SHARDS)
    model = Model(qualify_path(spark, folder), shards, min_count)
    texts = docs.select(_language_key(), "text")
    with temporary_tables(spark) as materialize, shuffle_cleanup(spark):
        word_stats = []
        for pass_index in range(passes):
            bigram_counts = _group_by_shard(
                map_batches(
                    texts, partial(_count, model, pass_index, passes), _PACKET_SCHEMA
                )
            )
            word_stats.append(
                materialize(
                    map_batches(
                        bigram_counts, partial(_write_bigrams, model), _PACKET_SCHEMA
                    )
                )
            )
        word_stats = _group_by_shard(reduce(DataFrame.union, word_stats))
        # This leaves each language with one small packet per word shard.
        shard_stats = repartition_and_sort(
            map_batches(word_stats, partial(_write_word_stats, model), _PACKET_SCHEMA),
            "language",
        )
        languages = map_batches(
            shard_stats, partial(_write_language_stats, model), _LANGUAGE_SCHEMA
        )
        languages.write.parquet(f"{folder}/languages")

    # Each bigram shard fetches the weights for its words, requesting each distinct word once.
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    packets = _read_languages(spark, model).select("language", shard_ids)
    for step in (_request_weights, _serve_weight_requests, _write_weights):
        packets = map_batches(
            _group_by_shard(packets), partial(step, model), _PACKET_SCHEMA
        )
    with shuffle_cleanup(spark):
        packets.write.format("noop").mode("append").save()
    return model


def compute_log_perplexities(
    docs: DataFrame, model: Model, passes: int = 2
) -> DataFrame:
    """Return the ``log_perplexity`` of each ``text_key`` under its language's model.

    The mean is taken over the text's words and its end token. Texts with no words, or whose
    language is not in the model, are omitted. Words are looked up in a single pass. Bigram shards
    are split across ``passes`` further passes, which reduces peak shuffle disk usage.
    """
    model_languages = _read_languages(docs.sparkSession, model)
    texts = docs.select(_language_key(), text_key().alias("text_key"), "text")
    lookups = [(_words, model.word_shards, 0, 1, _read_word_log_probs)]
    lookups += [
        (_extract_bigrams, model.shards, pass_index, passes, _read_bigram_gains)
        for pass_index in range(passes)
    ]
    with temporary_tables(docs.sparkSession) as materialize:
        partial_scores = []
        for *request_args, read_table in lookups:
            requests = map_batches(
                texts, partial(_build_lookup_requests, *request_args), _REQUEST_SCHEMA
            )
            requests = requests.join(model_languages, "language", "left_semi")
            requests = repartition_and_sort(requests, "language", "shard", "salt")
            partial_scores.append(
                materialize(
                    _sum_partial_scores(
                        map_batches(
                            requests,
                            partial(_serve_lookup_requests, model, read_table),
                            _PARTIAL_SCORE_SCHEMA,
                        )
                    )
                )
            )
        # Duplicate texts scale both sums equally, so they do not change the mean.
        totals = _sum_partial_scores(reduce(DataFrame.union, partial_scores))
        return store(
            totals.selectExpr("text_key", "-log_chance / n_bigrams AS log_perplexity")
        )


def _read_languages(spark: SparkSession, model: Model) -> DataFrame:
    return spark.read.schema("language string").parquet(f"{model.folder}/languages")


def _group_by_shard(packets: DataFrame) -> DataFrame:
    return repartition_and_sort(packets, "language", "shard")


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy("text_key").agg(
        *(F.sum(name).alias(name) for name in _PARTIAL_SCORE_SCHEMA.names[1:])
    )


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys.view(np.uint64) >> 32) * np.uint64(shards) >> 32).astype(np.int32)


def _select_shards_for_pass(
    shards: np.ndarray, num_shards: int, turn: int, passes: int
) -> np.ndarray:
    """Return the indices of the entries in ``shards`` that belong to pass number ``turn``."""
    return np.flatnonzero((np.arange(num_shards) % passes == turn).take(shards))


def _hash_bigrams(contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return splitmix64(
        splitmix64(contexts.view(np.uint64)) + next_words.view(np.uint64)
    ).view(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word keys, with a boundary token after each non-empty text, and per-text counts."""
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    counts = np.diff(offsets)
    keys = np.insert(hashes.view(np.int64), offsets[1:][counts > 0], _BOUNDARY_TOKEN)
    return keys, counts + (counts > 0)


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram keys of all texts and the number of bigrams per text."""
    words, counts = _words(texts)
    return _hash_bigrams(np.roll(words, 1), words), counts


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in first-seen order and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _pack_dictionary_encoded(dictionary: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialize a dictionary and its columns. Hashes do not compress, so each is stored once."""
    header = pack(dictionary)
    return len(header).to_bytes(4) + header + pack(*columns)


def _unpack_dictionary_encoded(
    packed: bytes, num_columns: int
) -> tuple[np.ndarray, ...]:
    header_end = 4 + int.from_bytes(packed[:4])
    return *unpack(packed[4:header_end], 1), *unpack(packed[header_end:], num_columns)


def _pack_bigrams(
    contexts: np.ndarray, next_words: np.ndarray, counts: np.ndarray
) -> bytes:
    """Serialize bigram counts. Equal contexts must be contiguous."""
    words, codes = _dictionary_encode(np.concatenate([contexts, next_words]))
    return _pack_dictionary_encoded(
        words, delta_encode(codes[: len(counts)]), codes[len(counts) :], counts
    )


def _unpack_bigrams(packed: bytes) -> np.ndarray:
    words, context_deltas, next_word_codes, counts = _unpack_dictionary_encoded(
        packed, 3
    )
    return np.stack([words[np.cumsum(context_deltas)], words[next_word_codes], counts])


def _iter_language_blocks(
    batches: Batches,
) -> Iterator[tuple[str, list[pa.RecordBatch]]]:
    """Yield single-language blocks of rows as ``(language, slices)`` pairs."""
    for block in slice_batches(batches, limit=_BLOCK_BYTES):
        languages = block["language"].dictionary_encode()
        for code, (row_indices,) in partition_by_shard(
            languages.indices.to_numpy(), np.arange(len(block))
        ):
            yield languages.dictionary[code].as_py(), list(
                slice_batches([block.take(row_indices)])
            )


def _count(model: Model, turn: int, passes: int, batches: Batches) -> Iterator[dict]:
    def extract_pass_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        words = _words(batch["text"])[0]
        prev_words = np.roll(words, 1)
        selected = _select_shards_for_pass(
            _assign_shards(_hash_bigrams(prev_words, words), model.shards),
            model.shards,
            turn,
            passes,
        )
        return np.stack([prev_words[selected], words[selected]])

    for language, slices in _iter_language_blocks(batches):
        bigrams = np.hstack([extract_pass_bigrams(batch) for batch in slices])
        # This sort may leave equal bigrams non-adjacent; they are merged later in their shard.
        order = argsort_by_high_bits(bigrams[0] >> 40 << 40 | bigrams[1] & 2**40 - 1)
        bigrams = bigrams.take(order, axis=1)
        starts = find_run_starts(*bigrams)
        contexts, next_words = bigrams.take(starts, axis=1)
        counts = np.diff(starts, append=len(order))
        shards = _assign_shards(_hash_bigrams(contexts, next_words), model.shards)
        partitions = partition_by_shard(shards, contexts, next_words, counts)
        yield rows_to_columns(
            [(language, s, _pack_bigrams(*columns)) for s, columns in partitions],
            _PACKET_SCHEMA,
        )


def _iter_shard_packets(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    for key, packets in groupby(iter_records(batches), itemgetter("language", "shard")):
        yield key, map(itemgetter("packed"), packets)


def _merge_packets(
    packets: Iterable[bytes], num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the per-key sums of ``num_columns`` value columns."""
    keys = np.zeros(0, np.int64)
    sums = np.zeros((num_columns, 0), np.int64)
    unpacked = (unpack(packet, num_columns + 1) for packet in packets)
    for chunks in batch_by_weight(
        unpacked, lambda chunk: chunk.size, _MERGE_BATCH_ROWS
    ):
        keys = np.concatenate([keys, *(np.cumsum(chunk[0]) for chunk in chunks)])
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        sums = np.hstack([sums, *(chunk[1:] for chunk in chunks)]).take(order, axis=1)
        keys = keys[order[starts]]
        sums = np.add.reduceat(sums, starts, axis=1)
    return keys, sums


def _merge_bigram_packets(packets: Iterable[bytes]) -> np.ndarray:
    """Return the context, next word and summed count of each distinct bigram in the packets."""
    bigrams = np.zeros((3, 0), np.int64)
    for chunks in batch_by_weight(
        map(_unpack_bigrams, packets), lambda chunk: chunk.size, _MERGE_BATCH_ROWS
    ):
        bigrams = np.hstack([bigrams, *chunks])
        keys = _hash_bigrams(bigrams[0], bigrams[1])
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        counts = np.add.reduceat(bigrams[2][order], starts)
        bigrams = np.vstack([bigrams[:2].take(order[starts], axis=1), counts])
    return bigrams


def _write_bigrams(model: Model, batches: Batches) -> Iterator[dict]:
    for (language, shard), packets in _iter_shard_packets(batches):
        bigrams = _merge_bigram_packets(packets)
        frequent = bigrams[:, bigrams[2] >= model.min_count]
        if frequent.size:
            model.write(
                language,
                "bigrams",
                shard,
                _pack_bigrams(*frequent[:, np.argsort(frequent[0])]),
            )

        (words, codes), counts = _dictionary_encode(bigrams[:2].ravel()), bigrams[2]
        context_codes, next_word_codes = codes.reshape(2, -1)
        word_stats = np.bincount(
            np.minimum(counts, 5) * len(words) + context_codes, minlength=7 * len(words)
        ).reshape(7, -1)
        word_stats[0] = np.bincount(context_codes, counts, len(words))
        word_stats[6] = np.bincount(next_word_codes, minlength=len(words))
        order = np.argsort(words)
        partitions = partition_by_shard(
            _assign_shards(words[order], model.word_shards),
            words[order],
            *word_stats[:, order],
        )
        yield rows_to_columns(
            [
                (language, s, pack(delta_encode(w), *stats))
                for s, (w, *stats) in partitions
            ],
            _PACKET_SCHEMA,
        )


def _write_word_stats(model: Model, batches: Batches) -> Iterator[dict]:
    for (language, shard), packets in _iter_shard_packets(batches):
        words, word_stats = _merge_packets(packets, len(_WORD_STAT_FIELDS))
        model.write(language, "words", shard, pack(delta_encode(words), *word_stats))
        # Totals over all words, then the number of words with 1, 2, 3, 4 and 5+ distinct contexts.
        shard_stats = np.append(
            word_stats.sum(axis=1),
            np.bincount(np.minimum(word_stats[6], 5), minlength=6)[1:],
        )
        yield rows_to_columns([(language, shard, pack(shard_stats))], _PACKET_SCHEMA)


def _write_language_stats(model: Model, batches: Batches) -> Iterator[dict]:
    for language, packets in groupby(iter_records(batches), itemgetter("language")):
        language_stats = sum(unpack(packet["packed"], 1)[0] for packet in packets)
        model.write(language, "tally", 0, pack(language_stats))
        yield rows_to_columns([(language, int(language_stats[0]))], _LANGUAGE_SCHEMA)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the frequencies of counts 1 to 4.

    Falls back to half the count when a tiny corpus gives no estimate between 0 and the count.
    """
    n = counts_of_counts.astype(float)
    k = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
    return np.append(0, np.where((estimates > 0) & (estimates < k), estimates, k / 2))


def _read_language_stats(model: Model, language: str) -> list[np.ndarray]:
    """Return a language's summed word statistics and its histogram of continuation counts."""
    return np.split(
        unpack(model.read(language, "tally", 0), 1)[0], [len(_WORD_STAT_FIELDS)]
    )


@dataclass(frozen=True)
class _WordTable:
    """Sorted word keys with their context totals, backoff weights and lower-order probabilities."""

    words: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    chances: np.ndarray
    unseen: float

    @classmethod
    def read(cls, model: Model, language: str, shard: int) -> "_WordTable":
        packed = model.read(language, "words", shard)
        columns = unpack(packed, 8) if packed else np.zeros((8, 0), np.int64)
        word_deltas = columns[0]
        totals = columns[1]
        counts_of_counts = columns[2:7]
        continuation_counts = columns[7]
        language_totals, continuation_hist = _read_language_stats(model, language)
        bigram_discounts = estimate_discounts(language_totals[1:5])
        unigram_discounts = estimate_discounts(continuation_hist[:4])
        # A stored bigram adds its discount to the backoff mass; a pruned one adds its full count.
        backoff_mass = [
            bigram_discounts[min(n, 3)] if n >= model.min_count else n
            for n in range(1, 6)
        ]
        backoffs = np.array(backoff_mass, float) @ counts_of_counts / totals
        # The discounted lower-order mass is split evenly over the vocabulary plus one unknown word.
        unseen_prob = (
            unigram_discounts[[1, 2, 3, 3, 3]]
            @ continuation_hist
            / language_totals[6]
            / (continuation_hist.sum() + 1)
        )
        unigram_probs = (
            continuation_counts - unigram_discounts[np.minimum(continuation_counts, 3)]
        ) / language_totals[6] + unseen_prob
        return cls(np.cumsum(word_deltas), totals, backoffs, unigram_probs, unseen_prob)


def _request_weights(model: Model, batches: Batches) -> Iterator[dict]:
    for language, shard in map(itemgetter("language", "shard"), iter_records(batches)):
        if packed := model.read(language, "bigrams", shard):
            words = np.sort(_unpack_dictionary_encoded(packed, 3)[0])
            partitions = partition_by_shard(
                _assign_shards(words, model.word_shards), words
            )
            requests = [
                (language, s, pack(np.append(shard, delta_encode(w))))
                for s, (w,) in partitions
            ]
            yield rows_to_columns(requests, _PACKET_SCHEMA)


def _serve_weight_requests(model: Model, batches: Batches) -> Iterator[dict]:
    """Look up word weights. Responses preserve request order, so they can omit the word keys."""
    for (language, shard), packets in _iter_shard_packets(batches):
        table = _WordTable.read(model, language, shard)
        weights = np.stack([table.totals * table.backoffs, table.chances])
        for packet in packets:
            (requesting_shard,), word_deltas = np.split(unpack(packet, 1)[0], [1])
            words = np.cumsum(word_deltas)
            requested_weights = weights[:, np.searchsorted(table.words, words)].ravel()
            dictionary, codes = _dictionary_encode(requested_weights.view(np.int64))
            packed = shard.to_bytes(4) + _pack_dictionary_encoded(
                dictionary, *codes.reshape(2, -1)
            )
            yield rows_to_columns(
                [(language, int(requesting_shard), packed)], _PACKET_SCHEMA
            )


def _write_weights(model: Model, batches: Batches) -> Iterator[dict]:
    """Write each bigram shard's word weights, ordered by word shard and then by word key."""
    for (language, shard), packets in _iter_shard_packets(batches):
        responses = (
            _unpack_dictionary_encoded(packet[4:], 2) for packet in sorted(packets)
        )
        weights = np.hstack(
            [dictionary[np.stack(codes)] for dictionary, *codes in responses]
        )
        dictionary, codes = _dictionary_encode(weights.ravel())
        model.write(
            language,
            "weights",
            shard,
            _pack_dictionary_encoded(dictionary, *codes.reshape(2, -1)),
        )
    yield rows_to_columns([], _PACKET_SCHEMA)


class _LogProbTable(NamedTuple):
    """Log-probability terms by sorted key, with a default for missing keys.

    ``bigrams_each`` is the amount each lookup adds to a text's bigram count.
    """

    keys: np.ndarray
    values: np.ndarray
    default: float
    bigrams_each: int


def _read_word_log_probs(model: Model, language: str, shard: int) -> _LogProbTable:
    """Load each word's log backoff weight plus its lower-order log probability.

    The terms can be combined because every token in a text, including the boundary, occurs once
    as a context and once as a next word.
    """
    table = _WordTable.read(model, language, shard)
    return _LogProbTable(
        table.words, np.log(table.backoffs * table.chances), np.log(table.unseen), 1
    )


def _read_bigram_gains(model: Model, language: str, shard: int) -> _LogProbTable:
    """Load each stored bigram's log-probability gain over the backoff-only estimate."""
    packed = model.read(language, "bigrams", shard)
    if not packed:
        return _LogProbTable(np.zeros(0, np.int64), np.zeros(0), 0.0, 0)
    words, context_deltas, next_word_codes, counts = _unpack_dictionary_encoded(
        packed, 3
    )
    context_codes = np.cumsum(context_deltas)
    dictionary, *codes = _unpack_dictionary_encoded(
        model.read(language, "weights", shard), 2
    )
    backoff_mass, unigram_probs = weights = np.empty((2, len(words)))
    order = np.lexsort((words, _assign_shards(words, model.word_shards)))
    weights[:, order] = dictionary.view(float)[np.stack(codes)]
    bigram_discounts = estimate_discounts(_read_language_stats(model, language)[0][1:5])
    gains = (counts - bigram_discounts[np.minimum(counts, 3)]) / (
        backoff_mass[context_codes] * unigram_probs[next_word_codes]
    )
    keys = _hash_bigrams(words[context_codes], words[next_word_codes])
    order = np.argsort(keys)
    return _LogProbTable(keys[order], np.log1p(gains[order]), 0.0, 0)


def _build_lookup_requests(
    extract_keys: Callable, num_shards: int, turn: int, passes: int, batches: Batches
) -> Iterator[dict]:
    """Build per-shard lookup requests, salted to spread the skew caused by hot keys.

    Salting is safe because any task can read any shard.
    """

    def extract_pass_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        keys, counts = extract_keys(batch["text"])
        shards = _assign_shards(keys, num_shards)
        selected = _select_shards_for_pass(shards, num_shards, turn, passes)
        return (
            shards[selected],
            keys[selected],
            np.repeat(batch["text_key"].to_numpy(), counts)[selected],
        )

    for language, slices in _iter_language_blocks(batches):
        shards, keys, text_keys = map(
            np.concatenate, zip(*map(extract_pass_keys, slices), strict=True)
        )
        max_packet_size = max(2 * len(keys) * passes // num_shards, _MIN_PACKET_SIZE)
        packets = []
        for shard, (shard_text_keys, shard_keys) in partition_by_shard(
            shards, text_keys, keys
        ):
            for start in range(0, len(shard_text_keys), max_packet_size):
                packed = _pack_request(
                    shard_text_keys[start : start + max_packet_size],
                    shard_keys[start : start + max_packet_size],
                )
                packets.append(
                    (
                        language,
                        shard,
                        packed,
                        start and int(shard_text_keys[start] ^ start),
                    )
                )
        yield rows_to_columns(packets, _REQUEST_SCHEMA)


def _pack_request(text_keys: np.ndarray, keys: np.ndarray) -> bytes:
    """Serialize a lookup request, sorting the keys for better compression and faster lookups."""
    starts = find_run_starts(text_keys)
    order = argsort_by_high_bits(keys)
    text_indices = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(text_keys))
    )
    return _pack_dictionary_encoded(
        text_keys[starts], text_indices[order], delta_encode(keys[order])
    )


def _serve_lookup_requests(
    model: Model, read_table: Callable[..., _LogProbTable], batches: Batches
) -> Iterator[dict]:
    for (language, shard), packets in _iter_shard_packets(batches):
        table = read_table(model, language, shard)
        for packet in packets:
            text_keys, text_indices, key_deltas = _unpack_dictionary_encoded(packet, 2)
            values = np.full(len(text_indices), table.default)
            found, positions = lookup_sorted(table.keys, np.cumsum(key_deltas))
            values[found] = table.values[positions]
            yield {
                "text_key": text_keys,
                "log_chance": np.bincount(text_indices, values),
                "n_bigrams": np.bincount(text_indices) * table.bigrams_each,
            }
