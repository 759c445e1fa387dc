"""Classify URLs using allow/block rules and the host link graph, in pure Spark SQL.

Trust propagates forward along links from trusted hosts (TrustRank; Gyöngyi et al., 2004), and
distrust propagates backward from blocked hosts (Anti-TrustRank; Krishnan and Raj, 2006). Both are
personalized PageRank and are computed together. Pages that match no rule get their host's verdict.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.tasks import unused_column_name, store, temporary_tables

ALLOW, BLOCK = "allow", "block"

# Captures the host from an anchor tag's absolute or scheme-relative href.
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, letters.upper(), letters)


def _host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {
        "host": F.coalesce(_ascii_lower(host), F.lit("")),
        "path": F.coalesce(path, F.lit("")),
    }


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host is parsed after the first ``://``. If that is missing or the URL is null, host and path
    are empty. Ties between rules of equal length go to the first one listed.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return pages.withColumns(_host_and_path()).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from a page's host (``source``) to another host (``target``)."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)))
    links = pages.select(
        _host_and_path()["host"].alias("source"), F.explode(targets).alias("to")
    )
    links = links.select("source", _ascii_lower(F.col("to")).alias("target"))
    return links.filter("source <> '' AND source <> target").distinct()


def seeds_from_rules(labeled_df: DataFrame) -> DataFrame:
    """Seed each ``host``'s ``trust`` or ``distrust`` with its net share of allowed or blocked pages."""
    net_share = F.expr(
        f"(count_if(verdict = '{ALLOW}') - count_if(verdict = '{BLOCK}')) / count(*)"
    )
    hosts_df = (
        labeled_df.filter("host <> ''")
        .groupBy("host")
        .agg(net_share.alias("lead"))
        .filter("lead <> 0")
    )
    return hosts_df.selectExpr(
        "host", "greatest(lead, 0D) AS trust", "greatest(-lead, 0D) AS distrust"
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    A host's score is its seed weight plus ``damping`` times its neighbors' contributions. This is
    personalized PageRank up to a constant factor, scaled so that an unlinked seed keeps its weight
    and thresholds are independent of graph size. Each iteration propagates only the residual mass
    from the previous one, until that is less than ``tolerance`` times the seed mass. Intermediate
    tables are periodically summed into a checkpoint and deleted, which keeps storage bounded.
    """
    with temporary_tables(
        links.sparkSession
    ) as store_temp, ExitStack() as checkpoint_stack:

        def store_until_checkpoint(df: DataFrame) -> DataFrame:
            return checkpoint_stack.enter_context(temporary_tables(df.sparkSession))(df)

        edges_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)"
        edges_df = store_until_checkpoint(links.selectExpr(edges_expr))
        # Materialize so that Spark can apply skew join optimization to high-degree hosts.
        degrees_df = store_until_checkpoint(edges_df.groupBy("kind", "host").count())
        transitions_df = store_temp(
            edges_df.join(degrees_df, ["kind", "host"]).selectExpr(
                "kind", "host", "next", f"{damping}D / count AS share"
            )
        )
        seed_mass_df = seeds.unpivot(
            "host", ["trust", "distrust"], "kind", "mass"
        ).filter("mass > 0")
        accumulated_df = residual_df = store_until_checkpoint(
            seed_mass_df.select("kind", "host", "mass")
        )
        for iteration in range(1, math.ceil(math.log(tolerance, damping)) + 1):
            propagated_df = (
                residual_df.join(transitions_df, ["kind", "host"])
                .groupBy("kind", F.col("next").alias("host"))
                .agg(F.expr("sum(mass * share) AS mass"))
            )
            if iteration % _CHECKPOINT_INTERVAL:
                residual_df = store_until_checkpoint(propagated_df)
            else:
                totals_df = accumulated_df.groupBy("kind", "host").agg(
                    F.sum("mass").alias("mass")
                )
                with checkpoint_stack.pop_all():
                    accumulated_df, residual_df = store_until_checkpoint(
                        totals_df
                    ), store_until_checkpoint(propagated_df)
            if residual_df.isEmpty():
                break
            accumulated_df = accumulated_df.union(residual_df)
        score_exprs = (
            f"sum(if(kind = '{kind}', mass, 0D)) AS {kind}"
            for kind in ("trust", "distrust")
        )
        return store(accumulated_df.groupBy("host").agg(*map(F.expr, score_exprs)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.25,
    **propagation_kwargs: float,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to each page.

    A page that matches no rule is blocked if its host's distrust exceeds its trust by more than
    ``threshold``, so hosts unreachable from the seeds and pages without a host are allowed. Seeds
    (``host``, ``trust``, ``distrust``) are derived from the rules by default. Null HTML has no
    links, links are deduplicated, and existing columns with the six output names are replaced. Long
    pages are scanned in full, duplicate rows get the same verdict, and empty input stays empty.
    """
    labeled_df = apply_rules(pages, rules)
    seeds = seeds_from_rules(labeled_df) if seeds is None else seeds
    scores_col = unused_column_name(labeled_df, "scores")
    scores_df = propagate_trust(extract_host_links(pages), seeds, **propagation_kwargs)
    scores_df = scores_df.select(F.struct("*").alias(scores_col))
    scored_df = labeled_df.join(
        scores_df, F.col("host") == F.col(scores_col)["host"], "left"
    ).withColumns(
        {
            kind: F.coalesce(F.col(scores_col)[kind], F.lit(0.0))
            for kind in ("trust", "distrust")
        }
    )
    host_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    return scored_df.withColumn("verdict", F.coalesce("verdict", host_verdict)).drop(
        scores_col
    )
