"""Document quality filtering based on text statistics and per-language perplexity.

Unusually high perplexity for a language indicates garbled or foreign text; unusually low
perplexity indicates boilerplate.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm import kneser_ney
from meterbook.llm.arrays import argsort_by_high_bits, segment_sums
from meterbook.llm.tasks import add_text_columns, unused_column_name, store
from meterbook.llm.words import NOT_WHITESPACE, Words, to_utf8_buffers

TEXT_STATS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
)

_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
# Selects the first byte of each word character by excluding UTF-8 continuation bytes (0x80-0xBF).
_WORD_CHAR_MASK = bytes(NOT_WHITESPACE[byte] and byte >> 6 != 2 for byte in range(256))
_NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))
# The odd multiplier used in Fibonacci hashing, negated to fit in a signed 64-bit integer.
_GOLDEN_RATIO_MULTIPLIER = 0x61C8864680B583EB
_REPEAT_WINDOW_WORDS = 3
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts computed over each full text, replacing any columns with the same names.

    ``n_words`` counts words delimited by ASCII whitespace and ``word_chars`` their code points;
    ``n_symbols`` counts the characters ``#*$%&|<>``; ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line; ``n_repeat_words`` counts words covered by a trigram that occurs
    more than once in the text. All counts are 0 for null text.
    """
    return add_text_columns(
        docs, F.col("text"), _compute_text_statistics, TEXT_STATS_SCHEMA
    )


def perplexity_bands(
    scored_docs: DataFrame,
    quantiles: tuple[float, float] = (0.02, 0.98),
    margin: float = 0.5,
    lower_median_ratio: float = 0.25,
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` acceptable ``log_perplexity`` for each ``lang``.

    Location and scale are the median and scaled MAD over the language's distinct texts, computed
    exactly on values rounded to two decimals. Both are robust while outliers are a minority, and
    duplicate texts count once. The band extends ``margin`` beyond the given ``quantiles`` of a
    normal distribution with that location and scale, so a corpus without outliers loses no rows.

    The lower bound is capped at ``lower_median_ratio`` times the median: the model is trained on
    the texts it scores, so good text with one or two duplicates scores many standard deviations
    below the rest.
    """
    distinct_texts = scored_docs.select("lang", "text_key", "log_perplexity").distinct()
    histogram = distinct_texts.groupBy(
        "lang", F.round("log_perplexity", 2).alias("cell")
    ).count()
    # Binning limits each language's window partition to a few thousand rows at any corpus size.
    median_expr = F.percentile("cell", 0.5, F.col("count")).over(
        Window.partitionBy("lang")
    )
    median = F.col("centre")
    with_median = histogram.withColumn("centre", median_expr)
    scaled_mad = _MAD_SCALE_FACTOR * F.percentile(
        F.abs(F.col("cell") - median), 0.5, F.col("count")
    )
    lower, upper = (median + NormalDist().inv_cdf(q) * scaled_mad for q in quantiles)
    bands = with_median.groupBy("lang", "centre").agg(
        F.least(lower - margin, median * lower_median_ratio).alias("lowest"),
        (upper + margin).alias("highest"),
    )
    return bands.drop("centre")


def evaluate_quality(
    docs: DataFrame,
    model: kneser_ney.Model,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    **bands,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``text_key``, statistics, band and two quality flags.

    ``base_failed`` flags texts that are too short or too repetitive. A row is ``kept`` if it passes
    those checks and its ``perplexity`` is within its language's band, bounds included. Bands are
    computed only from texts that are not ``base_failed``, so a language with no such texts has no
    band. Texts with no words, or in a language missing from the model, have no perplexity and are
    not kept. Null ``lang`` is treated as a separate language, duplicate rows get the same result,
    and other columns are ignored. Long texts are not truncated, and empty input gives empty output.
    """
    keyed_docs = docs.select(
        "doc_id", "lang", kneser_ney.text_key().alias("text_key"), "text"
    )
    scores = kneser_ney.compute_log_perplexities(docs, model)
    scored_docs = store(
        add_text_statistics(keyed_docs).drop("text").join(scores, "text_key", "left")
    )
    band_lang_col = unused_column_name(scored_docs, "band_lang")
    is_repetitive = f"100 * n_repeat_words > {max_repeated_percent} * n_words"
    base_failed = f"n_words < {min_words} OR {is_repetitive}"
    passing_docs = scored_docs.filter(f"NOT ({base_failed})")
    thresholds = store(perplexity_bands(passing_docs, **bands)).withColumnRenamed(
        "lang", band_lang_col
    )
    return scored_docs.join(
        thresholds, F.col("lang").eqNullSafe(F.col(band_lang_col)), "left"
    ).selectExpr(
        *("doc_id", "lang", "text_key", *TEXT_STATS_SCHEMA.names),
        "exp(log_perplexity) AS perplexity",
        "exp(lowest) AS lowest_perplexity",
        "exp(highest) AS highest_perplexity",
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND ifnull(log_perplexity BETWEEN lowest AND highest, false) AS kept",
    )


def _compute_text_statistics(texts: pa.Array) -> dict:
    data, offsets = to_utf8_buffers(texts)
    raw_bytes, words = data.tobytes(), Words.of(texts)

    def count_bytes(byte_mask: bytes) -> np.ndarray:
        return segment_sums(
            np.frombuffer(raw_bytes.translate(byte_mask), bool), offsets
        )

    return {
        "n_words": words.counts,
        "word_chars": count_bytes(_WORD_CHAR_MASK),
        "n_symbols": count_bytes(_SYMBOL_MASK),
        "n_dup_lines": _count_duplicate_lines(Words.of(texts, _NON_NEWLINE_MASK)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    is_nonblank = has_word.to_numpy(zero_copy_only=False)[lines.ids]
    text_indices = np.unique((lines.owners() << 32 | lines.ids)[is_nonblank]) >> 32
    return segment_sums(is_nonblank, lines.bounds) - np.bincount(
        text_indices, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    N-grams are dictionary-encoded one word at a time, dropping those whose prefix is unique.
    """
    word_ids = words.ids.astype(np.int64)
    text_indices = words.owners()
    starts = np.flatnonzero(words.remaining() >= _REPEAT_WINDOW_WORDS)
    # Prefilter by hash: a truncated hash shows that most n-grams are unique and need no encoding.
    hashes = text_indices
    for offset in range(_REPEAT_WINDOW_WORDS):
        hashes = (
            hashes * _GOLDEN_RATIO_MULTIPLIER + np.roll(word_ids, -offset)
        ) * _GOLDEN_RATIO_MULTIPLIER
    hashes = hashes[starts] >> 32 << 32
    order = argsort_by_high_bits(hashes)
    matches_next = np.diff(hashes[order], append=1) == 0
    starts = starts[order[matches_next | np.roll(matches_next, 1)]]

    ngram_ids = text_indices[starts] * len(words.vocabulary) + word_ids[starts]
    for offset in range(1, _REPEAT_WINDOW_WORDS):
        ngram_ids = ngram_ids * len(words.vocabulary) + word_ids[starts + offset]
        ngram_ids = (
            pa.array(ngram_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return segment_sums(is_covered, words.bounds)
