"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample text. A text compresses best with the
dictionary of its own language, and the margin over the runner-up serves as a confidence score.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.tasks import (
    add_text_columns,
    top_k_per_key,
    unused_column_name,
    temporary_tables,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

# Limits the broadcast size: at most this many dictionaries, each no larger than its sample.
MAX_LANGUAGES = 500
# Compress in independent chunks, or a long text would match itself instead of the dictionary.
_CHUNK_BYTES = 2048
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters(
    format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    strategy=zstandard.STRATEGY_LAZY,
    window_log=19,
    hash_log=17,
    chain_log=19,
    search_log=3,
    min_match=4,
    target_length=64,
)
# zstandard stores a block uncompressed unless it saves a few bytes, which would hide small margins.
_PADDING = bytes(32)


def train_dictionaries(
    labelled: DataFrame, sample_rows: int = 600, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from excerpts of at most ``sample_rows`` of its texts.

    Distinct texts are sampled by their hash alone, so the sample is independent of ids, duplicates
    and row order. Rows with a null language or no letters are ignored.
    """
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    offset_range = F.greatest(F.length("text") - excerpt_chars, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod("draw", offset_range).cast("int") + 1, excerpt_chars
    )
    with temporary_tables(labelled.sparkSession) as materialize:
        text_hashes = materialize(valid_docs.drop("text").distinct())
        language_counts = materialize(text_hashes.groupBy("lang").count())
        if language_counts.count() > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        # Hashes are uniform, so those far beyond the expected cutoff can be dropped before ranking.
        expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
        is_candidate = expected_rank < 2 * sample_rows + 50
        candidates = text_hashes.join(F.broadcast(language_counts), "lang").filter(
            is_candidate
        )
        sampled_hashes = top_k_per_key(candidates, "lang", "draw", sample_rows)
        sample = valid_docs.join(
            F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi"
        )
        rows = (
            sample.groupBy("lang").agg(F.sort_array(F.collect_set(excerpt))).collect()
        )
    return {lang: " ".join(texts).lower().encode() for lang, texts in sorted(rows)}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns based on each row's full ``text``.

    The score is the fraction of bytes the best dictionary saves over the second best, or over a
    blank dictionary if there is only one. Rows scoring below ``min_margin`` are rejected. Ties go
    to the first language by name, with score 0. Null texts and texts with no letters are labelled
    ``und`` and rejected, as are all rows if there are no dictionaries. Existing columns with these
    names are overwritten. Rows are classified independently, regardless of length or duplicates.
    Empty input produces empty output.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(dictionaries)
    return add_text_columns(
        docs,
        F.col("text"),
        partial(_predict_languages, broadcast_dictionaries, min_margin),
        PREDICTION_SCHEMA,
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    row_col = unused_column_name(docs, "row")
    wrapped = docs.select(F.struct("*").alias(row_col), "text")
    predictions = identify_languages(wrapped, dictionaries, min_margin)
    return predictions.filter("NOT rejected").select(f"{row_col}.*")


def _compute_compressed_sizes(dictionary: bytes, texts: list[bytes]) -> list[int]:
    """Return each text's compressed size, summed over padded chunks regardless of text length."""
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=_COMPRESSION_PARAMS)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=_COMPRESSION_PARAMS
    ).compress

    def compressed_size(text: bytes) -> int:
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        return sum(len(compress(chunk + _PADDING)) for chunk in chunks)

    return list(map(compressed_size, texts))


def _predict_languages(
    dictionaries: Broadcast, min_margin: float, texts: pa.Array
) -> dict:
    languages = sorted(dictionaries.value)
    has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    valid_indices = np.flatnonzero(
        has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    )
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if len(valid_indices):
        lowercased = (
            pc.utf8_lower(texts.take(valid_indices)).cast(pa.large_binary()).to_pylist()
        )
        candidates = [dictionaries.value[language] for language in languages]
        candidates += [_PADDING] * (len(candidates) == 1)
        sizes = np.array(
            [
                _compute_compressed_sizes(dictionary, lowercased)
                for dictionary in candidates
            ]
        )
        best_indices = sizes[: len(languages)].argmin(axis=0)
        best_sizes = np.take_along_axis(sizes, best_indices[None], axis=0)[0]
        predictions[valid_indices] = np.array(languages, object)[best_indices]
        scores[valid_indices] = 1 - best_sizes / np.partition(sizes, 1, axis=0)[1]
    rejected = np.ones(len(texts), bool)
    rejected[valid_indices] = scores[valid_indices] < min_margin
    return {"lang_pred": predictions, "score": scores, "rejected": rejected}
