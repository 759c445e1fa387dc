"""Check that task retries are idempotent, even if a failed attempt wrote some or all of its files."""

from collections import Counter
from itertools import islice

import pytest

from meterbook.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("recovery")
    texts = [generate_text(seed, 150) for seed in range(20)]
    texts += [
        *texts[:3],
        replace_random_words(texts[3], 0, 1),
        f"{texts[4][:400]} {generate_text(99, 90)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [(n, text, "xa", "s0") for n, text in enumerate(texts)])
    docs.write.parquet(f"{base_dir}/documents.parquet")
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://a.net/' AS url", "text AS html"
    )
    pages_df.write.parquet(f"{base_dir}/pages.parquet")
    return str(base_dir)


def with_simulated_retries(map_in_arrow):
    """Wrap mapInArrow so that each task has two discarded attempts before it succeeds.

    The first attempt stops after one output batch, and the second after the last batch.
    """

    def patched(df, func, schema):
        def run_with_retries(batches):
            batches = list(batches)
            for max_batches in (1, None):
                list(islice(func(iter(batches)), max_batches))
            yield from func(iter(batches))

        return map_in_arrow(df, run_with_retries, schema)

    return patched


def outcome(df):
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trip,
        queries.quality_verdicts,
        queries.near_copy_groups,
        queries.repeated_passages,
        queries.archive_round_trip,
        queries.text_scores,
    ],
)
def test_task_retries_are_idempotent(spark, data_dir, monkeypatch, query):
    baseline_df = query(spark, data_dir)
    expected = outcome(baseline_df)
    df_class = type(baseline_df)
    monkeypatch.setattr(
        df_class, "mapInArrow", with_simulated_retries(df_class.mapInArrow)
    )
    assert outcome(query(spark, data_dir)) == expected
