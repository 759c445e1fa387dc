"""PII detection with regular expressions and a skip-chain conditional random field (CRF).

The CRF labels the words of a document. Its variables are the candidate tokens: words with a digit,
an @ or a leading capital, the two words after a cue such as "password" or a title, and every other
mention of any of these in the document. All other words are treated as non-PII, but still serve as
context features. Words that match ignoring case and surrounding punctuation are linked by skip
edges, each to its next mention at any distance, which keeps the graph size linear in the text.
"""

import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm import skip_chain
from meterbook.llm.arrays import concat_ranges, find_run_starts, splitmix64
from meterbook.llm.pii_patterns import (
    BASE_PII_KINDS,
    CUE_WORD_PATTERN,
    PREFILTER_PATTERN,
    Span,
    announced_spans,
    base_spans,
)
from meterbook.llm.tasks import add_text_columns, temporary_tables
from meterbook.llm.words import Words, to_utf8_buffers

PII_KINDS = (*BASE_PII_KINDS, "secret", "person")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_DETECTION_SCHEMA = pa.schema({"base_spans": _SPANS_TYPE, "spans": _SPANS_TYPE})
_LABEL_SCHEMA = pa.schema({"spans": _SPANS_TYPE})

_PII_CANDIDATE_PATTERN = r"[0-9@]|^[^\pL\pN]*\p{Lu}"
_PUNCTUATION = "!\"#$%&'()*,-./:;<=>?[\\]^_`{|}~"
_WORD_SHAPE_RULES = [(re.compile(r"[^\W\dA-Z]+"), "a"), (re.compile("[A-Z]+"), "A")]
_DIGITS_PATTERN = re.compile(r"\d+")
_CONTEXT_OFFSETS = (-2, -1, 1)


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF and its PII kinds. Label ``i`` maps to ``kinds[i - 1]``; 0 means no PII."""

    field: skip_chain.SkipChainCRF
    kinds: tuple[str, ...]


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Add weak training labels as ``spans``, using regex matches and cue-based rules."""

    def label_batch(texts: pa.Array) -> dict:
        return {
            "spans": _search_spans(texts, lambda t: base_spans(t) + announced_spans(t))
        }

    return add_text_columns(docs, F.col("text"), label_batch, _LABEL_SCHEMA)


def fit_tagger(
    labelled_docs: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_rows_per_class: int = 300,
    max_text_chars: int = 4000,
) -> CrfTagger:
    """Fit the CRF on a sample of rows with ``text`` and ``spans`` (kind, start, end).

    Samples by hash up to ``max_rows_per_class`` distinct texts with spans and as many without,
    each at most ``max_text_chars`` characters long. Spans whose kind is not in ``kinds`` are
    ignored. A tagger fitted on an empty sample adds no spans.
    """
    eligible = labelled_docs.filter(F.length("text").between(1, max_text_chars)).select(
        "text", "spans"
    )
    text_hash = F.xxhash64("text")
    has_spans = F.coalesce(F.size("spans") > 0, F.lit(False))
    with temporary_tables(eligible.sparkSession) as materialize:
        hashes = materialize(
            eligible.select(
                has_spans.alias("has_spans"), text_hash.alias("draw")
            ).distinct()
        )
        strata = (
            hashes.filter(condition).orderBy("draw")
            for condition in ("has_spans", "NOT has_spans")
        )
        sampled_hashes = [
            row.draw for stratum in strata for row in stratum.head(max_rows_per_class)
        ]
    # This filter is pushed down to the scan, so labels are recomputed only for the sampled texts.
    sample = (
        eligible.filter(text_hash.isin(sampled_hashes))
        .groupBy("text")
        .agg(F.max("spans").alias("spans"))
    )
    sample = sample.toArrow().sort_by("text")
    tokens = _CandidateTokens(sample["text"].combine_chunks())
    spans = [
        [Span(**span) for span in text_spans or ()]
        for text_spans in sample["spans"].to_pylist()
    ]
    crf = skip_chain.fit(tokens.graph(), tokens.labels(spans, kinds), len(kinds) + 1)
    return CrfTagger(crf, tuple(kinds))


def detect_pii(
    docs: DataFrame, tagger: CrfTagger, min_chance: float = 0.5
) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus CRF predictions).

    Span offsets are in code points, and spans are sorted by kind, then start. The CRF adds each run
    of words whose marginal probability for one kind exceeds ``min_chance``, excluding words already
    matched by a regex; ties go to the first kind. Null text is treated as empty, rows are processed
    independently, and existing columns with either name are replaced. Long texts are not
    truncated, and empty input gives empty output.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return add_text_columns(
        docs,
        F.col("text"),
        partial(_detect_pii_batch, broadcast_tagger, min_chance),
        _DETECTION_SCHEMA,
    )


def _search_spans(
    texts: pa.Array, find_spans: Callable[[str], list[Span]]
) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(texts[i].as_py()) if may_match else []
        for i, may_match in enumerate(prefilter_mask)
    ]


def _detect_pii_batch(
    broadcast_tagger: Broadcast, min_chance: float, texts: pa.Array
) -> dict:
    tagger = broadcast_tagger.value
    tokens = _CandidateTokens(texts)
    spans = [list(text_spans) for text_spans in tokens.base]
    if len(tokens.places):
        marginals, _ = tagger.field.marginals(tokens.graph())
        labels = marginals[:, 1:].argmax(axis=1) + 1
        labels[(marginals[:, 1:].max(axis=1) <= min_chance) | (tokens.matched > 0)] = 0
        kind_order = {
            kind: i for i, kind in enumerate(dict.fromkeys(PII_KINDS + tagger.kinds))
        }
        updated_texts = set()
        for text_idx, label, start, end in tokens.runs(labels):
            spans[text_idx].append(Span(tagger.kinds[label - 1], start, end))
            updated_texts.add(text_idx)
        for text_idx in updated_texts:
            spans[text_idx].sort(key=lambda span: (kind_order[span.kind], span.start))
    return {"base_spans": tokens.base, "spans": spans}


@lru_cache(maxsize=2**17)
def _extract_word_features(word: str) -> tuple[int, ...]:
    """Return leading and trailing punctuation lengths, and hashed word and shape features."""
    stripped = word.strip(_PUNCTUATION)
    prefix_len = len(word) - len(word.lstrip(_PUNCTUATION))
    shape = _DIGITS_PATTERN.sub("0", stripped)
    for pattern, replacement in _WORD_SHAPE_RULES:
        shape = pattern.sub(replacement, shape)
    char_classes = f"{''.join(sorted(set(shape)))} {len(stripped).bit_length()}"
    features = (stripped.lower(), shape[:8], char_classes, word[:prefix_len][-1:])
    return (
        prefix_len,
        len(word) - prefix_len - len(stripped),
        *(zlib.crc32(feature.encode()) for feature in features),
    )


def _find_candidate_positions(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return positions of words that resemble PII or follow a cue, and their other mentions."""
    normalized = [
        word.strip(_PUNCTUATION).lower() for word in vocabulary.to_numpy(False)
    ]
    normalized = pa.array(normalized, pa.large_string())

    def match_mask(strings: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)

    is_candidate = match_mask(vocabulary, _PII_CANDIDATE_PATTERN)[words.ids]
    text_indices = words.owners()
    cue_positions = np.flatnonzero(match_mask(normalized, CUE_WORD_PATTERN)[words.ids])
    is_nonempty = match_mask(normalized, ".")
    for distance in (-offset for offset in _CONTEXT_OFFSETS if offset < 0):
        after_cue = (
            cue_positions[
                cue_positions + distance < words.bounds[text_indices[cue_positions] + 1]
            ]
            + distance
        )
        is_candidate[after_cue] |= is_nonempty[words.ids[after_cue]]
    mention_keys = pa.array(
        text_indices << 32
        | normalized.dictionary_encode().indices.to_numpy()[words.ids]
    )
    return np.flatnonzero(
        pc.is_in(mention_keys, mention_keys.filter(is_candidate)).to_numpy(False)
    )


class _CandidateTokens:
    """The candidate PII tokens in a batch of texts. All character offsets are in code points."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        self.vocabulary = words.vocabulary.cast(pa.large_string())
        self.places = _find_candidate_positions(words, self.vocabulary)
        is_candidate = (
            np.bincount(words.ids[self.places], minlength=len(self.vocabulary)) > 0
        )
        vocab_features = np.zeros((len(self.vocabulary), 6), np.int64)
        features = map(
            _extract_word_features, self.vocabulary.filter(is_candidate).to_pylist()
        )
        vocab_features[is_candidate] = np.fromiter(
            features, (np.int64, 6), np.count_nonzero(is_candidate)
        )
        self.texts = words.owners()[self.places]
        prefix_lens, suffix_lens, self.cores, *self.looks = vocab_features[
            words.ids[self.places]
        ].T

        data, offsets = to_utf8_buffers(texts)
        continuation_offsets = np.flatnonzero(data >> 6 == 2)
        starts = words.starts[self.places] + prefix_lens
        ends = words.ends[self.places] - suffix_lens
        self.starts, self.ends, self.offsets = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (starts, ends, offsets)
        )
        self.base = _search_spans(texts, base_spans)
        self.matched = self.labels(self.base, BASE_PII_KINDS)

    def labels(self, spans: list[list[Span]], kinds: Sequence[str]) -> np.ndarray:
        """Label each token with the 1-based kind index of an overlapping span, or 0 if none."""
        flat_spans = [
            (kinds.index(kind) + 1, offset + start, offset + end)
            for offset, text_spans in zip(self.offsets.tolist(), spans, strict=False)
            for kind, start, end in text_spans
            if kind in kinds
        ]
        span_labels, starts, ends = np.array(flat_spans, np.int64).reshape(-1, 3).T
        first_tokens = np.searchsorted(self.ends, starts, "right")
        token_counts = np.maximum(np.searchsorted(self.starts, ends) - first_tokens, 0)
        labels = np.zeros(len(self.places), np.int64)
        labels[concat_ranges(first_tokens, token_counts)] = np.repeat(
            span_labels, token_counts
        )
        return labels

    def graph(self) -> skip_chain.TokenGraph:
        """Build the CRF graph: hashed token and context features, plus chain and skip edges."""
        words = self.words
        feature_columns = [self.matched, self.cores, *self.looks]
        lowercase_vocab = pc.utf8_lower(self.vocabulary).cast(pa.large_binary())
        hashes = replace(words, vocabulary=lowercase_vocab).hashes().view(np.int64)
        for offset in _CONTEXT_OFFSETS:
            neighbours = self.places + offset
            in_bounds = (neighbours >= words.bounds[self.texts]) & (
                neighbours < words.bounds[self.texts + 1]
            )
            feature_columns.append(hashes.take(neighbours, mode="clip") * in_bounds)
        features = splitmix64(
            (
                np.stack(feature_columns, axis=1) * 16 + np.arange(len(feature_columns))
            ).view(np.uint64)
        )

        chain_starts = np.flatnonzero(
            (np.diff(self.places) == 1) & (np.diff(self.texts) == 0)
        )
        mention_keys = self.texts << 32 | self.cores
        order = np.argsort(mention_keys, kind="stable")
        skip_starts = np.flatnonzero(np.diff(mention_keys[order]) == 0)
        edges = (chain_starts, chain_starts + 1), (
            order[skip_starts],
            order[skip_starts + 1],
        )
        return skip_chain.TokenGraph(
            (features % skip_chain.NUM_HASH_BUCKETS).astype(np.int64), edges
        )

    def runs(self, labels: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Merge adjacent tokens with the same non-zero label into (text index, label, start, end)."""
        tagged = np.flatnonzero(labels)
        run_keys = self.places[tagged] - np.arange(len(tagged))
        bounds = [
            *find_run_starts(run_keys, self.texts[tagged], labels[tagged]),
            len(tagged),
        ]
        runs = []
        for run_start, run_end in pairwise(bounds):
            first = tagged[run_start]
            last = tagged[run_end - 1]
            text_idx = self.texts[tagged[run_start]]
            start, end = (self.starts[first], self.ends[last]) - self.offsets[text_idx]
            runs.append((int(text_idx), int(labels[first]), int(start), int(end)))
        return runs
