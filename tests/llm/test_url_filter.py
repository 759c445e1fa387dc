import numpy as np
import pytest

from meterbook import folders
from meterbook.llm.queries import URL_RULES, url_verdicts
from meterbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    classify_urls,
    propagate_trust,
)


def pages(spark, rows):
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )
    return df.selectExpr("*", "1 AS host", "2 AS scores", "3 AS verdict", "4 AS trust")


def make_html_links(*hosts):
    return "".join(f'<a class="x" href="https://{host}/a">a</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/en/12?q#f": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/\nx": ("example.org", "/ES/\nx", "org/", "allow"),
        "http://shop.com/de/x": ("shop.com", "/de/x", "com/de/", "block"),
        "http://É.org?u=http://b.com/de/": ("É.org", "", None, "allow"),
        "http://c.com:80/de/": ("c.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*expected, *expected]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in urls]), URL_RULES
    ).orderBy("page_id")
    actual = classified_df.select("host", "path", "rule", "verdict").collect()
    assert [tuple(row) for row in actual] == [expected[url] for url in urls]


def test_rule_order_breaks_length_ties(spark):
    rules = [Rule(BLOCK, "a.net", "/"), Rule(ALLOW, "net", "/ab")]
    pages_df = pages(spark, [("http://a.net/abc", None)])
    verdicts = [
        classify_urls(pages_df, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ]
    assert verdicts == [BLOCK, ALLOW]


def test_host_links_are_deduplicated_and_exclude_self_links(spark):
    html = (
        make_html_links("b.net", "B.net", "a.net")
        + "<A HREF=//c.net?x><a href='/d'><img src='//e.net'>"
    )
    rows = [("http://a.net/", html * 20_000), ("http://a.net/2", html), (None, html)]
    assert sorted(extract_host_links(pages(spark, rows)).collect()) == [
        ("a.net", "b.net"),
        ("a.net", "c.net"),
    ]


def test_scores_solve_pagerank_equations(spark):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((12, 12)) < 0.2) & ~np.eye(12, dtype=bool)
    links_df = spark.createDataFrame(
        [(f"h{a}", f"h{b}") for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("h0", 1.0, 0.0), ("h1", 0.0, 0.5)],
        "host string, trust double, distrust double",
    )
    rows_by_host = {
        row.host: row
        for row in propagate_trust(links_df, seeds_df, 0.4, 1e-3).collect()
    }
    for score_column, edges, seed_scores in (
        ("trust", adjacency, np.eye(12)[0]),
        ("distrust", adjacency.T, np.eye(12)[1] / 2),
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(12) - 0.4 * transition_matrix.T, seed_scores)
        scores = [
            rows_by_host[f"h{n}"][score_column] if f"h{n}" in rows_by_host else 0
            for n in range(12)
        ]
        assert scores == pytest.approx(expected, abs=1e-3)


def test_intermediate_tables_are_cleaned_up(spark, monkeypatch):
    created_dirs = []
    live_dir_counts = []
    original_scratch_folder = folders.scratch_folder

    def spy_scratch_folder(*args):
        created_dirs.append(original_scratch_folder(*args))
        live_dir_counts.append(
            sum(folders.exists(spark, path) for path in created_dirs)
        )
        return created_dirs[-1]

    monkeypatch.setattr(folders, "scratch_folder", spy_scratch_folder)
    cyclic_links_df = spark.sql(
        "VALUES ('a', 'b'), ('b', 'a') AS links(source, target)"
    )
    seeds_df = spark.sql("SELECT 'a' AS host, 1D AS trust, 0D AS distrust")
    scores = dict(
        propagate_trust(cyclic_links_df, seeds_df, 0.5, 1e-4)
        .select("host", "trust")
        .collect()
    )
    assert scores == pytest.approx({"a": 4 / 3, "b": 2 / 3}, abs=1e-4)
    assert len(created_dirs) > 20 and max(live_dir_counts) <= 9
    assert [
        path for path in created_dirs if folders.exists(spark, path)
    ] == created_dirs[-1:]


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    rows = [
        ("http://bad.com/x", make_html_links("victim.net")),
        ("http://good.org/x", make_html_links("press.net")),
        ("http://farm.net/x", make_html_links("bad.com")),
        ("http://feeder.net/x", make_html_links("farm.net")),
        ("http://press.net/x", make_html_links("bad.com")),
        ("http://victim.net/x", ""),
    ]
    classified_rows = classify_urls(
        pages(spark, rows), [*URL_RULES, Rule(BLOCK, "bad.com")]
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == BLOCK} == {
        "bad.com",
        "farm.net",
        "feeder.net",
    }


def test_query_propagates_trust_forward_and_distrust_backward(spark, tmp_path):
    rows = [
        ("http://shop.com/de/x", ""),
        ("http://farm.net/x", make_html_links("shop.com")),
        ("http://feeder.net/x", make_html_links("farm.net")),
        ("http://good.org/x", make_html_links("press.net", "blog.net")),
        ("http://press.net/x", ""),
        ("http://alone.net/x", ""),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.verdict for row in actual] == [BLOCK] * 3 + [ALLOW] * 3
    assert [row.distrust for row in actual] == pytest.approx(
        [1, 0.85, 0.85**2, 0, 0, 0]
    )
    assert [row.trust for row in actual] == pytest.approx([0, 0, 0, 1, 0.85 / 2, 0])


def test_handles_empty_input_and_no_rules(spark):
    assert classify_urls(pages(spark, []), []).collect() == []
