import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from meterbook.llm import kneser_ney, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    enumerate_texts,
    generate_text,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_discounts(counts):
    n = Counter(counts)
    discounts = {0: 0.0}
    for k in (1, 2, 3):
        estimate = (
            n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2] or 1) * n[k + 1] / n[k]
        )
        discounts[k] = estimate if 0 < estimate < k else k / 2
    return lambda count: discounts[min(count, 3)]


def extract_bigrams(text):
    words = split_words(ascii_lower(text))
    return list(pairwise([None, *words, None])) if words else []


def reference_bigram_model(texts, min_count):
    """Return a function computing P(word | context) directly from the Kneser-Ney definition."""
    counts = Counter(bigram for text in texts for bigram in extract_bigrams(text))
    continuation_counts = Counter(word for _, word in counts)
    counts_by_context = defaultdict(dict)
    for (context, word), count in counts.items():
        counts_by_context[context][word] = count
    bigram_discount = reference_discounts(counts.values())
    unigram_discount = reference_discounts(continuation_counts.values())
    unseen_mass = sum(map(unigram_discount, continuation_counts.values())) / (
        len(continuation_counts) + 1
    )

    def probability(context, word):
        backoff_prob = (
            continuation_counts[word]
            - unigram_discount(continuation_counts[word])
            + unseen_mass
        ) / len(counts)
        total = sum(counts_by_context[context].values())
        if not total:
            return backoff_prob
        discounted_counts = {
            w: n - bigram_discount(n)
            for w, n in counts_by_context[context].items()
            if n >= min_count
        }
        return (
            discounted_counts.get(word, 0)
            + (total - sum(discounted_counts.values())) * backoff_prob
        ) / total

    return probability


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab \n\r#é", k=60)) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c a b c d",
        generate_text(1, 400_000),
    ]
    stats_df = quality.add_text_statistics(
        documents(spark, enumerate_texts(texts))
    ).orderBy("doc_id")
    assert [
        tuple(row) for row in stats_df.select(quality.TEXT_STATS_SCHEMA.names).collect()
    ] == [reference_statistics(text) for text in texts]
    assert reference_statistics("a b c a b c d") == (7, 7, 0, 0, 6)


@pytest.mark.parametrize("min_count", [1, 2])
def test_perplexities_match_reference(spark, tmp_path, min_count):
    corpora = {
        "xa": [generate_text(seed, 80) for seed in range(30)] + [generate_text(0, 80)],
        None: EDGE_CASE_TEXTS,
    }
    train_rows = [(0, text, lang) for lang, texts in corpora.items() for text in texts]
    model = kneser_ney.train(
        documents(spark, train_rows), str(tmp_path), min_count, shards=5
    )
    eval_rows = [
        *train_rows,
        (1, generate_text(99, 50) + " unseen words", "xa"),
        (2, "other language", "xb"),
    ]
    docs = documents(spark, eval_rows).withColumn("text_key", kneser_ney.text_key())
    scored_rows = docs.join(
        kneser_ney.compute_log_perplexities(docs, model), "text_key"
    ).collect()

    reference_models = {
        lang: reference_bigram_model(texts, min_count)
        for lang, texts in corpora.items()
    }
    assert len(scored_rows) == sum(
        bool(split_words(text)) and lang != "xb" for _, text, lang in eval_rows
    )
    for row in scored_rows:
        log_probs = [
            math.log(reference_models[row.lang](*bigram))
            for bigram in extract_bigrams(row.text)
        ]
        assert row.log_perplexity == pytest.approx(-sum(log_probs) / len(log_probs))


def test_large_vocabulary_has_no_count_collisions(spark, tmp_path):
    # The texts have the same structure but no words in common, so all seen texts must get the
    # same score, as must all unseen texts.
    texts = [" ".join(f"w{text_id}x{n}" for n in range(100)) for text_id in range(400)]
    seen, unseen = texts[:300], texts[300:]
    model = kneser_ney.train(
        documents(spark, enumerate_texts(seen * 2)), str(tmp_path), shards=160
    )
    docs = documents(spark, enumerate_texts(texts)).withColumn(
        "text_key", kneser_ney.text_key()
    )
    scored_df = docs.join(
        kneser_ney.compute_log_perplexities(docs, model), "text_key"
    ).orderBy("doc_id")

    reference_model = reference_bigram_model(seen * 2, 2)
    expected = []
    for group in (seen, unseen):
        log_probs = [
            math.log(reference_model(*bigram)) for bigram in extract_bigrams(group[0])
        ]
        expected += [-sum(log_probs) / len(log_probs)] * len(group)
    assert [row.log_perplexity for row in scored_df.collect()] == pytest.approx(
        expected
    )
    assert len(list(tmp_path.glob("*-words-*"))) == 20


def test_perplexity_bands_reject_both_tails_and_keep_normal_text(spark, tmp_path):
    normal_rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate(["xa", "xb"] * 120)
    ]
    garbled_row = (-1, " ".join(f"zq{n}x" for n in range(80)), "xa")
    boilerplate_row = (-2, " ".join(f"notice{n}" for n in range(80)), "xb")
    edge_case_rows = [(None, text, None) for text in EDGE_CASE_TEXTS]
    docs = documents(
        spark, [*normal_rows, garbled_row, *[boilerplate_row] * 100, *edge_case_rows]
    )
    results = quality.evaluate_quality(
        docs, kneser_ney.train(docs, str(tmp_path), shards=4)
    ).collect()

    assert len(results) == docs.count()
    assert {row.doc_id for row in results if row.kept} == {
        row[0] for row in normal_rows
    }
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[-1].perplexity > by_id[-1].highest_perplexity
        and not by_id[-1].base_failed
    )
    assert (
        by_id[-2].perplexity < by_id[-2].lowest_perplexity and not by_id[-2].base_failed
    )
    assert all(row.base_failed for row in results if row.doc_id is None)


def test_thresholds_are_robust_to_frequent_junk_and_keep_near_duplicates(
    spark, tmp_path
):
    clean_texts = [generate_text(seed, 200) for seed in range(180)]
    clean_texts += [replace_random_words(text, 0, 2) for text in clean_texts[:20]]
    # Synthetic distribution: 10% of the long texts are garbled, and most texts are short fragments.
    rng = random.Random(0)
    garbled_texts = [
        " ".join(
            word + "".join(rng.choices("#*$%&", k=3))
            for word in generate_text(-seed, 200).split()
        )
        for seed in range(1, 23)
    ]
    short_texts = [f"zq{n}x qz{n}x xq{n}z" for n in range(300)]
    docs = documents(
        spark, enumerate_texts([*clean_texts, *garbled_texts, *short_texts])
    )
    results = quality.evaluate_quality(
        docs, kneser_ney.train(docs, str(tmp_path), shards=4)
    ).collect()

    assert sum(not row.base_failed for row in results) == len(clean_texts) + len(
        garbled_texts
    )
    assert {row.doc_id for row in results if row.kept} == set(range(len(clean_texts)))


def test_perplexity_band_bounds_are_inclusive(spark, tmp_path, monkeypatch):
    def zero_width_bands(scored_df):
        return scored_df.selectExpr(
            "lang", "log_perplexity AS lowest", "log_perplexity AS highest"
        )

    monkeypatch.setattr(quality, "perplexity_bands", zero_width_bands)
    docs = documents(spark, [(1, generate_text(0, 200))])
    assert (
        quality.evaluate_quality(docs, kneser_ney.train(docs, str(tmp_path), shards=2))
        .first()
        .kept
    )


def test_training_and_evaluation_handle_empty_input(spark, tmp_path):
    docs = documents(spark, [])
    assert (
        quality.evaluate_quality(docs, kneser_ney.train(docs, str(tmp_path))).collect()
        == []
    )
