"""Tests for heavily skewed keys, with automatic broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from meterbook.llm import components, url_filter, warc
from meterbook.llm.minhash import SimilarityConfig
from meterbook.llm.near_duplicates import find_near_duplicates
from meterbook.llm.tasks import (
    top_k_per_key,
    aggregate_for_skew_join,
    shuffle_cleanup,
    store,
)
from meterbook.session import session_settings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    enumerate_texts,
    generate_text,
)

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark):
    """Return a DataFrame where half of the rows have key 0 and the rest have unique keys."""
    return spark.range(1, ROW_COUNT + 1, 1, 8).selectExpr("id", "id * (id % 2) AS key")


def get_final_plan(df):
    with shuffle_cleanup(df.sparkSession):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def test_aggregate_join_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark)
    joined_df = df.join(
        aggregate_for_skew_join(df, "key", F.count("*").alias("size")), "key"
    )
    stored_df = store(joined_df.withColumn("task", F.spark_partition_id()))
    assert dict(stored_df.groupBy("size").count().collect()) == {
        1: ROW_COUNT // 2,
        ROW_COUNT // 2: ROW_COUNT // 2,
    }
    task_counts_df = stored_df.filter("key = 0").groupBy("task").count()
    assert max(row["count"] for row in task_counts_df.collect()) <= ROW_COUNT // 8


def test_skew_join_applies_when_followed_by_group_by_on_join_key(spark):
    keys_df = spark.range(ROW_COUNT).toDF("key")
    sums_df = (
        make_skewed_df(spark).join(keys_df, "key", "left_semi").groupBy("key").sum("id")
    )
    assert "skew=true" in get_final_plan(sums_df)


def test_shortcut_edges_uses_skew_join_for_large_star_graph(spark):
    edges_df = make_skewed_df(spark).selectExpr("id + 1 AS child", "key AS parent")
    assert "skew=true" in get_final_plan(components._shortcut_edges(edges_df))


def test_top_k_limits_rows_before_each_shuffle_and_ignores_partitioning(spark):
    df = spark.range(1000).selectExpr(
        "nullif(id % 3, 2) AS key", "-id AS heat", "id AS place"
    )
    for num_partitions in (1, 13):
        top_df = top_k_per_key(df.repartition(num_partitions), "key", "heat", 2)
        assert top_df.columns == df.columns
        assert sorted(row.place for row in top_df.collect()) == list(range(994, 1000))
    assert get_final_plan(top_df).count("2, Partial") == 2


def test_near_duplicates_dominating_corpus_form_one_cluster(spark):
    variants = [
        replace_random_words(generate_text(0, 200), seed, 1) for seed in range(300)
    ]
    texts = [
        *variants,
        *[variants[0]] * 300,
        *(generate_text(seed, 50) for seed in range(1, 40)),
    ]
    docs = documents(spark, enumerate_texts(texts), partitions=8)
    clusters_df = find_near_duplicates(
        docs, SimilarityConfig(85), block_weight=100_000
    ).orderBy("doc_id")
    assert [row.component_id for row in clusters_df.collect()] == [0] * 600 + list(
        range(600, 639)
    )


def test_payload_shared_by_half_of_pages_is_stored_once(spark, tmp_path):
    pages_df = spark.range(1, 2001, 1, 8).selectExpr(
        "id AS page_id",
        "'http://a.net/' AS url",
        "lpad(id * (id % 2), 100, 'x') AS html",
    )
    records_df = warc.read_records(warc.write_archives(pages_df, str(tmp_path)))
    assert dict(records_df.groupBy("refers_to").count().collect()) == {
        None: 1001,
        2: 999,
    }


def test_distrust_is_split_among_hosts_linking_to_blocked_host(spark):
    links_df = spark.range(0, 4000, 1, 8).selectExpr(
        "string(id) AS source", "'hub' AS target"
    )
    seeds_df = spark.sql("SELECT 'hub' AS host, 0D AS trust, 1D AS distrust")
    score_counts_df = (
        url_filter.propagate_trust(links_df, seeds_df).groupBy("distrust").count()
    )
    assert sorted(score_counts_df.collect()) == [
        (pytest.approx(0.85 / 4000), 4000),
        (1, 1),
    ]
