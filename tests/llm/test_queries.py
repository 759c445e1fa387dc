"""Check the dataset queries against SQL or pure Python reference implementations."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterbook.llm import queries, statements
from meterbook.llm.token_shards import tokenizer_file
from tests.llm.test_mixing import reference_targets
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import reference_statistics
from tests.llm.test_repeats import reference_remove_repeats
from tests.support import to_multiset


@pytest.fixture(scope="module")
def docs(small_data):
    return (
        pq.read_table(Path(small_data, "documents.parquet"))
        .sort_by("doc_id")
        .to_pylist()
    )


def zip_docs_with_results(docs, result_df):
    return zip(docs, result_df.orderBy("doc_id").collect(), strict=True)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_copy_groups, statements.NEAR_COPY_GROUPS),
        (queries.archive_round_trip, statements.ARCHIVE_ROUND_TRIP),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["near copies", "archives", "benchmark"],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{small_data}/{table_name}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, small_data)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == Counter(expected.fetchall())


def test_token_round_trip_matches_tokenizer(spark, small_data, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    offset = 0
    for doc, row in zip_docs_with_results(
        docs, queries.token_round_trip(spark, small_data)
    ):
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        assert tuple(row) == (
            doc["doc_id"],
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        offset += len(token_ids)


def test_quality_verdicts_match_reference(spark, small_data, docs):
    verdict_counts = Counter()
    for doc, row in zip_docs_with_results(
        docs, queries.quality_verdicts(spark, small_data)
    ):
        assert row[1:6] == reference_statistics(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        verdict_counts[row.base_failed, row.kept] += 1
    assert (
        not verdict_counts[True, True]
        and verdict_counts[False, True] > 20 * verdict_counts[False, False]
    )


def test_pii_spans_match_reference(spark, small_data, docs):
    for doc, row in zip_docs_with_results(
        docs, queries.personal_data_spans(spark, small_data)
    ):
        spans = reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert [
            span for span in row.spans.split(",") if span and "secret" not in span
        ] == serialized_spans


def test_repeated_passages_match_reference(spark, small_data, docs):
    expected = reference_remove_repeats([doc["text"] for doc in docs], 100)
    actual = zip_docs_with_results(docs, queries.repeated_passages(spark, small_data))
    for (doc, row), (spans, remaining_bytes) in zip(actual, expected, strict=True):
        size = len(doc["text"].encode())
        assert row[1:] == (
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )


def test_language_accuracy_on_held_out_documents(spark, small_data, docs):
    is_correct = []
    for doc, row in zip_docs_with_results(
        docs, queries.predicted_languages(spark, small_data)
    ):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert np.mean(is_correct) >= 0.95


def test_source_mix_meets_reference_targets(spark, small_data):
    rows = queries.source_mix(spark, small_data).collect()
    targets = reference_targets({row.source: row.source_size for row in rows})
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.05
    )


def test_every_page_has_a_verdict(spark, small_data):
    rows = queries.url_verdicts(spark, small_data).collect()
    assert len(rows) == pq.read_table(Path(small_data, "pages.parquet")).num_rows
    assert {row.verdict for row in rows} == {"allow", "block"}
