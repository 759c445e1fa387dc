import random
import re

import pytest

from meterbook.llm import decontamination
from meterbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    enumerate_texts,
    generate_text,
)
from tests.support import override_conf


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text, items):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(len(item_words := split_normalized_words(item_text)), 10)
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else ()
        )
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.fixture(params=["small benchmark", "full sieve and no broadcast"])
def any_size(request, spark, monkeypatch):
    if request.param == "small benchmark":
        yield
        return
    monkeypatch.setattr(decontamination, "SIEVE_BITS", range(6, 7))
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_contamination_matches_brute_force_reference(spark, any_size):
    rng = random.Random(0)
    question = generate_text(1, 30, "xb")
    items = [
        (9, question),
        (10, question),
        (10, question),
        (None, generate_text(2, 12)),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Two, THREE"), (6, "日本語"), (7, "ab " * 12), (8, "x y x y y x x")]
    words = question.split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "; ".join(words[5:15]).title(),
    ]
    texts += [
        f"{generate_text(3, 30_000)} {question} {generate_text(2, 12)}",
        "two",
        "three",
    ]
    texts += [" ".join(rng.choices("xy", k=60)) for _ in range(20)]
    rows = [*enumerate_texts(texts), (None, question), (None, question)]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    result_df = result_df.orderBy(result_df.doc_id.asc_nulls_last()).select(
        "n_words", "hit_words", "item_ids"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        reference_matches(text, items) for _, text in rows
    ]


@pytest.mark.parametrize("item_count", [1, 3000])
def test_scans_corpus_twice_regardless_of_benchmark_size(spark, item_count):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(
        spark, [(1, generate_text(0, 120)), (2, generate_text(0, 120, "xb"))]
    )
    benchmark_df = benchmark(
        spark, [(n, generate_text(n, 120)) for n in range(item_count)]
    )
    actual = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df
    ).collect()
    assert rows_read.value == 2 * 2 and {
        row.doc_id: row.item_ids for row in actual
    } == {1: ["0"], 2: []}


def test_lower_containment_threshold_joins_on_longer_prefix(spark):
    item_words = [f"w{n}" for n in range(10)]
    texts = [
        " ".join([*item_words[:n], "other", *item_words[n + 1 :]]) for n in range(10)
    ]
    docs_df = documents(spark, enumerate_texts(texts))
    benchmark_df = benchmark(spark, [(1, " ".join(item_words))])
    # Replacing one of the first or last two words changes at most two of the eight shingles.
    matched_df = find_contamination(docs_df, benchmark_df, min_containment=0.75).filter(
        "size(hit_words) = 10"
    )
    assert sorted(row.doc_id for row in matched_df.collect()) == [0, 1, 8, 9]


def test_drop_contaminated_filters_by_row_not_doc_id(spark):
    docs_df = documents(
        spark, [(1, "a leak"), (1, "clean"), (None, "Leak!"), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "leak")]))
    assert clean_df.columns == docs_df.columns
    assert {row[:2] for row in clean_df.collect()} == {(1, "clean"), (None, None)}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])
