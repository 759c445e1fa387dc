"""Tokenize a corpus into Re-Pair compressed shards and read it back.

Documents are range-partitioned by ID, and each task writes its range as a series of size-bounded
shard files. A manifest lists each file and its offset in the global token stream. The manifest is
written through Spark, so orphaned files from failed tasks are excluded from the result.
"""

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.folders import make_directory, qualify_path
from meterbook.llm.files import creating, open_input_file
from meterbook.llm.repair import ShardReader, encode_shard
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    rows_to_columns,
    repartition_and_sort,
    map_batches,
    iter_records,
    slice_batches,
    store,
)
from meterbook.llm.words import Words, from_utf8_buffers, to_utf8_buffers

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "file": pa.string(), "ids": pa.binary()}
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "n_docs": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_RANGE_SCHEMA = pa.schema(
    dict.fromkeys(["start", "stop", "first"], pa.int64()) | {"ids": pa.binary()}
)
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
# Matches a run of UTF-8 encoded Latin-1 letters.
_LATIN_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# Byte lookup table: 1 for ASCII letters, 2 for punctuation that never occurs in special tokens.
_BYTE_CLASSES = bytes(
    bytes([b]).isalpha() + 2 * (b in b".,;:!?#$%&*") for b in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_words: bool = False,
    shard_tokens: int = 1_000_000,
) -> DataFrame:
    """Tokenize each text in full, write shards under a new ``folder`` and return the manifest.

    Documents are written in ascending ``doc_id`` order, each terminated by ``end_id``. Set
    ``by_words`` only if the tokenizer drops whitespace, keeps runs of letters together and splits
    them from punctuation. Each distinct word is then encoded once, which produces the same token
    IDs many times faster.

    Null text is treated as empty. Null document IDs sort last, ties are broken by a hash of the
    text, and duplicate rows are all written. Documents are never split, so a very long one produces
    an oversized shard. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    make_directory(spark, folder)
    vocabulary = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = docs.select(
        F.col("doc_id").cast("long"), "text"
    ).repartitionByRange(*sort_keys)
    write_partition = partial(
        _write_shard_files,
        qualify_path(spark, folder),
        vocabulary,
        end_id,
        by_words,
        shard_tokens,
    )
    files_df = store(
        map_batches(
            partitioned_df.sortWithinPartitions(*sort_keys),
            write_partition,
            _MANIFEST_SCHEMA,
        )
    )

    # The unpartitioned window is safe because it sees only one row per task.
    partition_sizes_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    with_offsets_df = files_df.join(
        partition_sizes_df.select("part", partition_offset.alias("before")), "part"
    )
    manifest = with_offsets_df.selectExpr(
        "file", "before + start AS start", "n_tokens", "n_docs", "n_bytes"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``file``, ``start``, ``n_tokens``, ``n_docs`` and ``n_bytes``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``file`` and ``ids`` for each document in the listed shards.

    ``ids`` holds little-endian uint32 token IDs, and ``start`` is their offset in the token stream.
    """
    return map_batches(
        repartition_and_sort(manifest.select("file", "start"), "file"),
        _read_document_batches,
        DOCUMENT_SCHEMA,
    )


def read_ranges(
    manifest: DataFrame, ranges_df: DataFrame, stride: int = 2**20
) -> DataFrame:
    """Return the token ``ids`` for each half-open ``start`` to ``stop`` range of the token stream.

    Only the symbols around each range are decoded. Ranges are matched to shards by a range join
    with bins of width ``stride``. Positions past the end of the stream yield no IDs. Ranges are
    deduplicated, and empty or null ranges are dropped.
    """
    ranges_df = ranges_df.selectExpr(
        "bigint(start) AS start", "bigint(stop) AS stop"
    ).distinct()
    shards_df = manifest.selectExpr(
        "file", "start AS first", "start + n_tokens AS last"
    )

    def explode_bins(df: DataFrame, start_col: str, stop_col: str) -> DataFrame:
        bins = F.expr(
            f"explode(sequence({start_col} DIV {stride}, ({stop_col} - 1) DIV {stride}))"
        )
        return df.filter(f"{start_col} < {stop_col}").withColumn("cell", bins)

    candidates_df = explode_bins(ranges_df, "start", "stop").join(
        explode_bins(shards_df, "first", "last"), "cell"
    )
    overlaps_df = candidates_df.filter("start < last AND first < stop")
    overlaps_df = overlaps_df.filter(f"cell = greatest(start, first) DIV {stride}")
    segments_df = map_batches(
        repartition_and_sort(overlaps_df, "file"), _read_range_batches, _RANGE_SCHEMA
    )
    concat_expr = (
        "aggregate(array_sort(collect_list((first, ids))).ids, X'', (a, b) -> a || b)"
    )
    return segments_df.groupBy("start", "stop").agg(F.expr(concat_expr).alias("ids"))


class _CachingEncoder:
    """Tokenizer wrapper that caches per-word token IDs for the lifetime of the Python worker."""

    def __init__(self, vocabulary: str):
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bare_model = Tokenizer(self.tokenizer.model)
        self.known: dict[bytes, bytes] = {}

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts and return the per-text token counts and flattened token IDs."""
        encoded = list(_encode(self.tokenizer, texts.fill_null("").to_pylist()))
        ids, offsets = to_utf8_buffers(pa.array(encoded, pa.large_binary()))
        return np.diff(offsets) // 4, ids.view(np.uint32)

    @cached_property
    def spelling(self) -> dict[int, str]:
        """Translation table from each Latin-1 letter to its normalized, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letters = (c for c in map(chr, range(256)) if _LATIN_WORD.fullmatch(c.encode()))
        normalize = normalizer.normalize_str if normalizer else str
        return {
            ord(c): pre_tokenizer.pre_tokenize_str(normalize(c))[0][0] for c in letters
        }

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode and cache new words. Words of only Latin letters go directly to the model."""
        latin_words, other_words = [], []
        for word in words:
            (
                latin_words
                if word.isalpha() or _LATIN_WORD.fullmatch(word)
                else other_words
            ).append(word)
        normalized = (
            b" ".join(latin_words).decode().translate(self.spelling).split(" ")
            if latin_words
            else []
        )
        encoded = chain(
            _encode(self.bare_model, normalized),
            _encode(self.tokenizer, [word.decode() for word in other_words]),
        )
        new_entries = dict(zip(latin_words + other_words, encoded, strict=True))
        if len(self.known) + len(new_entries) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for word in list(islice(reversed(self.known), len(self.known) // 4)):
                del self.known[word]
        self.known.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return new_entries

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``whole``, assembled from cached per-word token IDs."""
        words = Words.of(_separate_punctuation(texts))
        distinct_words = words.distinct()
        encoded = list(map(self.known.get, distinct_words))
        cache_misses = [
            i for i, word_tokens in enumerate(encoded) if word_tokens is None
        ]
        new_entries = self._learn([distinct_words[i] for i in cache_misses])
        for i in cache_misses:
            encoded[i] = new_entries[distinct_words[i]]
        ids, offsets = to_utf8_buffers(
            pa.array(encoded, pa.large_binary()).take(words.ids)
        )
        return np.diff(offsets[words.bounds]) // 4, ids.view(np.uint32)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for start in range(0, len(texts), 2000):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + 2000], add_special_tokens=False
        )
        yield from (array("I", encoding.ids).tobytes() for encoding in encodings)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation to reduce the distinct word count."""
    data, offsets = to_utf8_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    split_points = (
        np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    )
    return from_utf8_buffers(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )


def _write_shard_files(
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    by_words: bool,
    shard_tokens: int,
    batches: Batches,
) -> Iterator[dict]:
    def encode_batches() -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in slice_batches(batches, limit=3 * shard_tokens):
            encoder = _get_encoder(vocabulary.value)
            lengths, ids = (encoder.by_words if by_words else encoder.whole)(
                batch["text"]
            )
            yield batch["doc_id"], lengths + 1, np.insert(
                ids, np.cumsum(lengths), end_id
            )

    partition_id = TaskContext.get().partitionId()
    start = 0
    for chunks in batch_by_weight(
        encode_batches(), lambda chunk: len(chunk[2]), shard_tokens // 2
    ):
        doc_ids, lengths, ids = zip(*chunks, strict=True)
        lengths, ids = np.concatenate(lengths), np.concatenate(ids)
        content = encode_shard(pa.concat_arrays(doc_ids), lengths, ids)
        path = f"{folder}/{partition_id:06}-{start:012}-{xxhash.xxh3_64_hexdigest(content)}.repair"
        with creating(path) as sink:
            sink.write(content)
        yield rows_to_columns(
            [(partition_id, path, start, len(ids), len(lengths), len(content))],
            _MANIFEST_SCHEMA,
        )
        start += len(ids)


def _read_document_batches(batches: Batches) -> Iterator[dict]:
    for entry in iter_records(batches):
        with open_input_file(entry["file"]) as source:
            reader = ShardReader(source)
            ids = reader.read(0, reader.doc_bounds[-1]).astype("<u4")
        yield {
            "doc_id": reader.doc_ids,
            "start": entry["start"] + reader.doc_bounds[:-1],
            "file": pa.repeat(entry["file"], len(reader.doc_ids)),
            "ids": from_utf8_buffers(ids.view(np.uint8), 4 * reader.doc_bounds).cast(
                pa.binary()
            ),
        }


def _read_range_batches(batches: Batches) -> Iterator[dict]:
    for path, overlaps in groupby(iter_records(batches), itemgetter("file")):
        with open_input_file(path) as source:
            reader = ShardReader(source)
            for overlap in overlaps:
                start, stop, shard_start = (
                    overlap["start"],
                    overlap["stop"],
                    overlap["first"],
                )
                ids = reader.read(
                    max(start - shard_start, 0),
                    min(stop, overlap["last"]) - shard_start,
                )
                yield rows_to_columns(
                    [(start, stop, shard_start, ids.astype("<u4").tobytes())],
                    _RANGE_SCHEMA,
                )
