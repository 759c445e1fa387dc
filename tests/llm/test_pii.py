import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import pii, skip_chain
from meterbook.llm.pii_patterns import announced_spans, base_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, enumerate_texts, generate_text

# All addresses, numbers, names and secrets in this file are synthetic test data.


def is_luhn_valid(digits):
    doubled = (int(d) * (1 + index % 2) for index, d in enumerate(reversed(digits)))
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def reference_spans(text):
    def extract_digits(value):
        return re.sub(r"\D", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0",
    "25",
    "256",
    "b.c",
    "1.2.3",
    "4242" * 4,
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert base_spans(text) == reference_spans(text)


def test_patterns_handle_very_long_words():
    assert base_spans("a" * 10**6 + " " + "9" * 10**6 + ".1.1.1 " + "a@" * 10**5) == []


def test_marginals_are_exact_on_acyclic_graph():
    rng = np.random.default_rng(0)
    crf = skip_chain.SkipChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    edges = (np.array([0, 2]), np.array([1, 3])), (np.array([1]), np.array([2]))
    beliefs, _ = crf.marginals(skip_chain.TokenGraph(np.arange(4)[:, None], edges))
    exact, (chain, skip) = np.zeros((4, 3)), crf.pairwise
    for y in product(range(3), repeat=4):
        score = (
            crf.weights[range(4), y].sum() + chain[y[:2]] + skip[y[1:3]] + chain[y[2:]]
        )
        exact[range(4), y] += np.exp(score)
    assert beliefs == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=2e-3)


def test_document_marginals_are_independent_of_batching():
    rng = np.random.default_rng(1)
    crf = skip_chain.SkipChainCRF(
        rng.normal(size=(50, 3)), 2 * rng.normal(size=(2, 3, 3))
    )
    tokens = rng.integers(0, 50, (20, 4))

    def compute_marginals(batch):
        doc_starts = 4 * np.arange(len(batch))
        chain = (doc_starts[:, None] + np.arange(3)).ravel()
        edges = (chain, chain + 1), (doc_starts, doc_starts + 3)
        return crf.marginals(skip_chain.TokenGraph(batch.reshape(-1, 1), edges))[0]

    unbatched = np.vstack(
        [compute_marginals(doc_tokens[None]) for doc_tokens in tokens]
    )
    assert compute_marginals(tokens) == pytest.approx(unbatched, rel=1e-9)


def name(seed):
    return f"{generate_text(seed, 1)}{generate_text(-seed, 1)}lin".capitalize()


def letter(seed):
    """Generate a text that names a person with and without a title, among other capitalized words."""
    rng = random.Random(seed)
    parts = [
        f"Dr. {name(seed)}",
        name(seed),
        name(seed + 1000),
        name(seed + 2000),
        name(seed + 2000),
    ]
    parts += [
        f'token = "{rng.getrandbits(128):x}"',
        f"a{seed}@example.org",
        f"1.2.3.{seed % 200}",
    ]
    rng.shuffle(parts)
    return " ".join(f"{generate_text(rng.random(), 8, 'xc')} {part}" for part in parts)


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [*map(letter, range(1, 150)), *EDGE_CASE_TEXTS, *[letter(1)] * 50]
    return pii.fit_tagger(pii.label_by_rules(documents(spark, enumerate_texts(texts))))


def collect_pii_spans(spark, tagger, texts):
    tagged_df = pii.detect_pii(
        documents(spark, enumerate_texts(texts)), tagger
    ).orderBy("doc_id")
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        for row in tagged_df.collect()
    ]


def test_skip_edge_propagates_cue_to_distant_mention(spark, tagger):
    filler = generate_text(0, 5, "xc")
    long_filler = generate_text(1, 20_000, "xc")
    with_cue = f"{filler} Dr. Quentara {long_filler} (Quentara), {filler}"
    without_cue = f"{filler} Quentara {long_filler} (Quentara), {filler}"
    assert collect_pii_spans(spark, tagger, [with_cue, without_cue]) == [
        [("person", "Quentara")] * 2,
        [],
    ]


def test_tags_lowercase_repeat_of_name(spark):
    texts = [
        f"{letter(seed)} {generate_text(seed, 8, 'xc')} {name(seed).lower()} {generate_text(-seed, 8, 'xc')}"
        for seed in range(1, 150)
    ]
    tagger = pii.fit_tagger(
        pii.label_by_rules(documents(spark, enumerate_texts(texts)))
    )
    filler = generate_text(0, 30, "xc")
    with_cue = f"{filler} Dr. Quentara {filler} quentara, {filler}"
    without_cue = f"{filler} Quentara {filler} quentara, {filler}"
    assert collect_pii_spans(spark, tagger, [with_cue, without_cue]) == [
        [("person", "Quentara"), ("person", "quentara")],
        [],
    ]


def test_learns_lowercase_secrets_from_labels(spark):
    def make_labelled_example(seed):
        rng = random.Random(seed)
        secret = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16))
        prefix = (
            f"{generate_text(seed, 8, 'xc')} {rng.choice(['password:', 'token ='])} "
        )
        spans = [("secret", len(prefix), len(prefix) + len(secret))]
        return f"{prefix}{secret} {generate_text(-seed, 8, 'xc')}", spans

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    tagger = pii.fit_tagger(
        spark.createDataFrame(map(make_labelled_example, range(1, 100)), schema)
    )
    held_out = [make_labelled_example(seed) for seed in range(500, 510)]
    assert collect_pii_spans(spark, tagger, [text for text, _ in held_out]) == [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in held_out
    ]


def test_tags_held_out_documents(spark, tagger):
    seeds = range(500, 540)
    predictions = collect_pii_spans(spark, tagger, [letter(seed) for seed in seeds])
    expected_kinds = ["email", "ip", "secret", "person", "person"]
    is_correct = [
        [kind for kind, _ in spans] == expected_kinds and spans[-1][1] == name(seed)
        for seed, spans in zip(seeds, predictions, strict=True)
    ]
    assert np.mean(is_correct) >= 0.9


@pytest.mark.parametrize(
    ("kind", "wording"),
    [("person", "Dr.\n{}"), ("person", "DR. {}"), ("secret", 'auth = "{}"')],
)
def test_crf_generalizes_beyond_labelling_rules(spark, tagger, kind, wording):
    seeds, texts, values = range(500, 600), [], []
    for seed, rng in zip(seeds, map(random.Random, seeds), strict=True):
        values.append(name(seed) if kind == "person" else f"{rng.getrandbits(128):x}")
        parts = (
            wording.format(values[-1]),
            name(seed + 1000),
            values[-1],
            name(seed + 2000),
        )
        texts.append(
            " ".join(f"{generate_text(rng.random(), 8, 'xc')} {part}" for part in parts)
        )
    assert not any(map(announced_spans, texts))
    predictions = collect_pii_spans(spark, tagger, texts)
    true_positives = sum(
        spans.count((kind, value))
        for spans, value in zip(predictions, values, strict=True)
    )
    precision = true_positives / sum(map(len, predictions))
    recall = true_positives / (2 * len(texts))
    assert precision >= 0.95 and recall >= 0.95


def test_preserves_base_spans_and_finds_none_in_edge_case_texts(spark, tagger):
    text = "😀 é x@y.zz, 10.0.0.1; 4242 4242 4242 4242 or +1 (555) 010-0000."
    assert collect_pii_spans(spark, tagger, [text, text, *EDGE_CASE_TEXTS]) == [
        [
            ("email", "x@y.zz"),
            ("ip", "10.0.0.1"),
            ("card", "4242 4242 4242 4242"),
            ("phone", "+1 (555) 010-0000"),
        ]
    ] * 2 + [[]] * len(EDGE_CASE_TEXTS)


def test_tagger_trained_on_empty_input_adds_no_spans(spark):
    empty_tagger = pii.fit_tagger(pii.label_by_rules(documents(spark, [])))
    assert collect_pii_spans(spark, empty_tagger, []) == []
    assert collect_pii_spans(spark, empty_tagger, ["Dr. Quentara Quentara a@b.c"]) == [
        [("email", "a@b.c")]
    ]


def test_probability_ties_resolve_to_first_kind(spark):
    weights = np.tile([-9.0, 0, 0], (skip_chain.NUM_HASH_BUCKETS, 1))
    tied_tagger = pii.CrfTagger(
        skip_chain.SkipChainCRF(weights, np.zeros((2, 3, 3))), ("secret", "person")
    )
    tagged_df = pii.detect_pii(
        documents(spark, [(1, "a Quentara")]), tied_tagger, min_chance=0.4
    )
    assert tagged_df.first().spans == [("secret", 2, 10)]
