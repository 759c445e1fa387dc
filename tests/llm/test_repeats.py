import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.repeats import remove_repeated_substrings
from meterbook.llm.segments import ANCHOR, Segmenter, deduplicate_segments
from meterbook.llm.suffix_array import suffix_array
from meterbook.llm.words import to_utf8_buffers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    enumerate_texts,
    generate_text,
)


def reference_remove_repeats(texts, length):
    """Return each text's removed ranges and remaining bytes, by brute force over all windows."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.item)
            if is_removed
        )
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining_bytes))
    return results


def collect_removals(docs_df, **options):
    rows = remove_repeated_substrings(docs_df, **options).orderBy("doc_id").collect()
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "frequent"), [(100, 4096), (100, 3), (30, 4096), (7, 50)]
)
def test_removal_matches_brute_force(spark, length, frequent):
    rng = random.Random(0)
    passage = generate_text(1, 200, "xc")
    long_text = generate_text(2, 30_000)
    excerpt_texts = [
        generate_text(seed, 9)
        + passage[rng.randrange(300) :][: rng.randrange(60, 160)]
        + generate_text(-seed, 9)
        for seed in range(10, 90)
    ]
    split_texts = [
        generate_text(3, 60)[:70],
        generate_text(3, 60)[70:140],
        generate_text(3, 60)[:140],
    ]
    noise = ["".join(rng.choices("ab\x00", [30, 1, 1], k=400)) for _ in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *excerpt_texts,
        *split_texts,
        *noise,
        long_text,
        replace_random_words(long_text, 0, 900),
        *EDGE_CASE_TEXTS,
        passage * 3,
    ]
    docs_df = documents(spark, enumerate_texts(texts))
    assert collect_removals(
        docs_df, length=length, frequent=frequent
    ) == reference_remove_repeats(texts, length)


def build_split_segments(segmenter, texts):
    """Build the segment table for the texts, treating every anchor as frequent."""
    data, offsets = to_utf8_buffers(pa.array(texts))
    tables = [np.zeros((segmenter.table_rows, 0), np.int64)]
    for pairs in (cuts.in_pairs() for cuts in segmenter.cuts(data, offsets)):
        locations = [pairs.texts, pairs.texts, pairs.starts - offsets[pairs.texts]]
        tables.append(np.vstack([*locations, segmenter.split_contents(data, pairs)]))
    return np.hstack(tables)


def collect_windows(*tables):
    runs = (run for table in tables for run in table.T.tolist())
    return {
        (doc, start + offset)
        for doc, _, start, count in runs
        for offset in range(count)
    }


def reference_repeats(texts, length):
    first_occurrences = {}
    return {
        (doc, start)
        for doc, text in enumerate(texts)
        for start in range(len(text) - length + 1)
        if first_occurrences.setdefault(text[start : start + length], (doc, start))
        != (doc, start)
    }


@settings(max_examples=200, deadline=None)
@given(
    st.sampled_from([7, 16, 30, 100]),
    st.lists(
        st.tuples(st.text("ab\x00", max_size=30), st.integers(0, 130)), min_size=1
    ),
)
def test_secondary_key_never_separates_equal_windows(length, text_specs):
    texts = [
        affix + generate_text(0, 60)[:size] + affix[::-1] for affix, size in text_specs
    ]
    segmenter = Segmenter(length)
    distinct, duplicates = deduplicate_segments(build_split_segments(segmenter, texts))
    assert collect_windows(
        duplicates, *segmenter.repeated_windows(distinct)
    ) == reference_repeats(texts, length)


def test_frequent_anchor_splits_into_small_groups_and_partial_duplicates_are_found():
    rng = random.Random(0)
    shared_text = generate_text(0, 60)[:92]
    segmenter = Segmenter(100)
    affixes = ["".join(rng.choices("abc", k=28)) for _ in range(2000)]
    texts = [affix + shared_text + rng.choice(affixes) for affix in affixes]
    distinct, duplicates = deduplicate_segments(build_split_segments(segmenter, texts))
    assert np.unique(distinct[ANCHOR], return_counts=True)[1].max() <= 4 * 4

    duplicate_windows = collect_windows(duplicates)
    actual = collect_windows(*segmenter.repeated_windows(distinct))
    assert actual and actual == reference_repeats(texts, 100) - duplicate_windows


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text(0, 60)
    docs_df = documents(
        spark, [(None, text), (2, text), (2, text), (2, None)], partitions=4
    )
    actual = sorted(
        (row.doc_id or 0, row.n_bytes, len(row.kept))
        for row in remove_repeated_substrings(docs_df).collect()
    )
    assert actual == [
        (0, len(text), 0),
        (2, 0, 0),
        (2, len(text), len(text)),
        (2, len(text), len(text)),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
