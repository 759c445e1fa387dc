import random
import zlib
from collections import Counter
from functools import cache
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.folders import scratch_folder
from meterbook.llm import queries
from meterbook.llm.elias_fano import EliasFano
from meterbook.llm.ngram_model import Model, NgramConfig, train
from meterbook.llm.scoring import SCORE_COLUMNS, _build_routing_table, score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    enumerate_texts,
    generate_text,
    split_words,
)
from tests.support import override_conf

START, END = 1, 2


class ReferenceModel:
    """Dictionary-based reference n-gram model that scores word by word with standard backoff."""

    def __init__(self, texts, config=NgramConfig()):
        self.order = config.order
        self.discount = config.discount
        counts = Counter(
            tokens[start : start + length]
            for tokens in map(self.tokens, texts)
            for length in range(1, config.order + 1)
            for start in range(len(tokens) - length + 1)
        )
        self.counts = {
            g: n for g, n in counts.items() if n >= config.min_count or len(g) == 1
        }
        self.words = Counter(
            {g[0]: n for g, n in counts.items() if len(g) == 1 and g[0] != START}
        )
        self.unknown = 1 / (self.words.total() + len(self.words) + 1)
        self.spent = Counter()
        for ngram, count in self.counts.items():
            self.spent[ngram[:-1]] += count - config.discount
        self.chance = cache(self.chance)

    @staticmethod
    def tokens(text):
        return (START, *split_words(ascii_lower(text)), END)

    def backoff(self, context):
        return 1 - self.spent[context] / self.counts.get(context, 1)

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 1) * self.unknown
        discounted_prob = (
            ngram in self.counts
            and (self.counts[ngram] - self.discount) / self.counts[ngram[:-1]]
        )
        return discounted_prob + self.backoff(ngram[:-1]) * self.chance(ngram[1:])

    def scores(self, text, quantization_step):
        tokens, factors = self.tokens(text), []
        for end in range(2, len(tokens) + 1):
            ngram = tokens[max(end - self.order, 0) : end]
            while len(ngram) > 1 and ngram not in self.counts:
                factors.append(self.backoff(ngram[:-1]))
                ngram = ngram[1:]
            factors.append(self.chance(ngram))
        return (
            len(tokens) - 1,
            sum(token in self.words for token in tokens),
            sum(log10(self.chance((token,))) for token in tokens[1:]),
            sum(
                round(log10(factor) / quantization_step) * quantization_step
                for factor in factors
            ),
        )


def generate_repetitive_text(seed, num_words):
    """Generate text from a small vocabulary so that higher-order n-grams repeat."""
    return " ".join(
        random.Random(seed).choices("abcDefgh", [20, 9, 5, 3, 2, 1, 1, 1], k=num_words)
    )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_repetitive_text(n, 5 * n) for n in range(25)),
    *[generate_text(1, 200)] * 2,
]
UNSEEN_TEXTS = [
    generate_repetitive_text(99, 3000),
    generate_text(2, 300),
    "a zzz a a zzz",
    "zzz",
]


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([1, 70, 5000, 2**40, 2**63 - 1]))
def test_elias_fano_access_and_search_match_sorted_array(data, max_value):
    runs = st.lists(
        st.tuples(st.integers(0, max_value), st.sampled_from([1, 1, 1, 2, 60, 200]))
    )
    values = np.sort(
        np.array(
            [v for v, run_length in data.draw(runs) for _ in range(run_length)],
            np.int64,
        )
    )
    encoded = EliasFano.over(EliasFano.encode(values))
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    random_targets = np.array(
        [0, *data.draw(st.lists(st.integers(0, 2**63 - 1)))], np.int64
    )
    targets = np.concatenate([values, values ^ 1, values // 2, random_targets])
    indices, is_equal = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact_and_rejects_unsorted_input():
    values = np.sort(np.random.default_rng(0).integers(0, 32 * 10_000, 10_000))
    assert len(EliasFano.encode(values)) * 8 < 10_000 * (5 + 3.6)
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


@pytest.mark.parametrize(
    ("chosen", "shards"),
    [
        (NgramConfig(), 1),
        (NgramConfig(), 23),
        (NgramConfig(order=4, min_count=3, discount=0.4, bits=16), 9),
        (NgramConfig(order=2, min_count=1), 5),
        (NgramConfig(order=1), 3),
    ],
)
def test_scores_match_reference_model(spark, chosen, shards):
    model_dir = scratch_folder(spark, "model")
    reference = ReferenceModel(TRAINING_TEXTS, chosen)
    model = train(
        documents(spark, enumerate_texts(TRAINING_TEXTS)), model_dir, chosen, shards
    )
    assert (model.tokens, model.distinct) == (
        reference.words.total(),
        len(reference.words),
    )
    assert (
        Model.open(spark, model_dir) == model
        and model.shards(spark).count() >= 0.8 * shards
    )

    rows = [
        (None, text) for text in [*TRAINING_TEXTS, *UNSEEN_TEXTS, *UNSEEN_TEXTS[1:]]
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'kept' AS text_key")
    actual = score(docs_df, model).collect()
    assert len(actual) == len(rows) and {row.text_key for row in actual} == {"kept"}
    for row in actual:
        expected = reference.scores(row.text, model.step)
        assert tuple(row[name] for name in SCORE_COLUMNS) == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize(
    "context", [(START,), ("a", "a"), ("h", "g"), ("zzz", "a"), ("a", "zzz")]
)
def test_probabilities_sum_to_one(context):
    reference = ReferenceModel(TRAINING_TEXTS)
    total = sum(
        reference.chance((*context, word)) for word in [*reference.words, "unknown"]
    )
    assert total == pytest.approx(1)


def test_handles_empty_input(spark):
    model = train(documents(spark, []), scratch_folder(spark, "model"))
    assert score(documents(spark, []), model).isEmpty()
    assert score(documents(spark, [(1, "a b")]), model).select(
        *SCORE_COLUMNS
    ).collect() == [(3, 0, 0, 0)]


def test_frequent_bigram_spans_shards_and_hot_shard_gets_more_tasks(spark):
    texts = [" ".join(f"of the w{n}x{k}" for k in range(100)) for n in range(200)]
    docs_df = documents(spark, enumerate_texts(texts + ["spam " * 100] * 300))
    model = train(
        docs_df, scratch_folder(spark, "model"), NgramConfig(min_count=1), shards=12
    )
    node_counts = [row.nodes for row in model.shards(spark).collect()]
    assert max(node_counts) < 2 * np.mean(node_counts)
    with override_conf(spark, "spark.sql.shuffle.partitions", "12"):
        assert np.diff(_build_routing_table(docs_df, model).lanes).max() >= 4
    reference = ReferenceModel([row.text for row in docs_df.collect()], model.settings)
    for row in score(docs_df, model).filter("doc_id % 100 = 0").collect():
        assert row.score == pytest.approx(
            reference.scores(row.text, model.step)[-1], rel=1e-9
        )


def test_text_scores_query_has_bounded_quantization_error(spark, small_data):
    docs = (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    held_out_ids = {
        d["doc_id"] for d in docs if zlib.crc32(str(d["doc_id"]).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids]
    )
    actual = queries.text_scores(spark, small_data).orderBy("doc_id").collect()
    quantization_step = -log10(reference.unknown / 4) / 1023
    for doc, row in zip(docs, actual, strict=True):
        *counts, base_score, exact_score = reference.scores(doc["text"], 1e-12)
        assert row[:5] == (
            doc["doc_id"],
            doc["doc_id"] in held_out_ids,
            *counts,
            reference.words.total(),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(
            reference.scores(doc["text"], quantization_step)[-1], rel=1e-9
        )
        # A token has at most three factors, each off by at most half a quantization step.
        assert (
            abs(row.score - exact_score) / row.n_tokens
            <= 1.5 * quantization_step
            < 0.01
        )
