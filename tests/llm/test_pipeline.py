from collections import Counter

import pytest

import corpus_pipeline
from meterbook.llm import token_shards
from meterbook.llm.tasks import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import override_conf

QUESTION = generate_text(999, 15)


def dataset(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def rows():
    clean_rows = [
        (n, generate_text(n, 120, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["xa", "xb"] * 30)
    ]
    injected_rows = [
        (100, clean_rows[0][1], "xa", "s0"),
        (101, replace_random_words(clean_rows[1][1], 0, 1), "xb", "s1"),
        (102, f"{generate_text(102, 90)} {QUESTION}", "xa", "s2"),
        (103, "12 345", "xa", "s0"),
        (None, generate_text(104, 40_000), None, None),
    ]
    return [*clean_rows, clean_rows[2], *injected_rows]


def test_each_stage_drops_only_expected_rows(spark, tmp_path, rows):
    data_dir = dataset(spark, tmp_path, rows)
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs.dtypes
    expected_ids = Counter(row[0] for row in rows)
    for stage_name, dropped_ids in {
        "language_id": [103],
        "near_dedup": [2, 100, 101],
        "decontamination": [102],
    }.items():
        docs, expected_ids = store(
            stages[stage_name](spark, docs, data_dir)
        ), expected_ids - Counter(dropped_ids)
        assert (
            docs.dtypes == schema
            and Counter(row.doc_id for row in docs.collect()) == expected_ids
        )
    mixed_df = store(stages["mixing"](spark, docs, data_dir))
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        mixed_df.dtypes == schema
        and set(copy_counts) <= set(expected_ids)
        and max(copy_counts.values()) == 2
    )

    with override_conf(spark, corpus_pipeline.SHARDS_DIR_KEY, str(tmp_path / "shards")):
        output_rows = (
            stages["token_output"](spark, mixed_df, data_dir).orderBy("start").collect()
        )
    assert Counter(row.doc_id for row in output_rows) == copy_counts
    assert [row.start for row in output_rows[1:]] == [
        row.start + row.n_tokens for row in output_rows[:-1]
    ]
    assert token_shards.read_manifest(spark, str(tmp_path / "shards")).count() > 0


def test_pipeline_handles_edge_case_rows(spark, tmp_path, rows):
    edge_case_rows = [
        (doc_id, text, lang, None)
        for text in EDGE_CASE_TEXTS
        for doc_id, lang in ((None, "xa"), (7, None))
    ]
    result_df = corpus_pipeline.run(
        spark, dataset(spark, tmp_path, rows + edge_case_rows)
    )
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {row.doc_id for row in result_df.collect()} == {*range(60), None}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, dataset(spark, tmp_path, [])).collect() == []
