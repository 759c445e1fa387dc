import random
from collections import Counter, defaultdict
from math import ceil, floor, log2, sqrt

import pytest

from meterbook.llm import mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def collect_allocations(docs, seed=0, **plan_kwargs):
    measured_df = mixing.measure(docs, seed)
    return mixing.allocate_copies(
        measured_df, mixing.plan_mix(measured_df, **plan_kwargs)
    ).collect()


def reference_targets(sizes):
    """Allocate targets by weight, redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["a", "B", "é", "😀", "￿", "", None], [30, 3, 9, 20, 4, 9, 9], k=900
    )
    texts = [generate_text(n, rng.choice([3, 20, 80])) for n in range(900)]
    base_rows = [
        (n, text, None, source)
        for n, (text, source) in enumerate(zip(texts, sources, strict=True))
    ]
    base_rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    return [
        *base_rows,
        *base_rows[:20],
        (1, None, None, "wordless"),
        (2, generate_text(1, 9000), None, "one"),
    ]


def test_allocations_meet_weighted_targets(spark, rows):
    allocations = collect_allocations(documents(spark, rows))
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in allocations:
        assert (
            row.size == len(split_words(row.text))
            and row.taken == row.copies * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(
            max_doc_sizes[row.source], row.size * (1 + (row.doc_id in range(20)))
        )
    targets = reference_targets(sizes)
    assert len(allocations) == len(rows)
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 2
        )


def test_sample_matches_pareto_ranking_and_size_is_seed_independent(spark):
    rng = random.Random(1)
    synthetic_rows = [
        (n, "w " * rng.randint(0, 99), None, rng.choice("aaaaab")) for n in range(6000)
    ]
    docs = documents(spark, synthetic_rows)
    sizes_by_seed = []
    for seed in range(2):
        measured_df = mixing.measure(docs, seed)
        plan, strata = mixing.plan_mix(measured_df, total_share=0.7), defaultdict(list)
        sample_sizes = {
            (p.source, c): s.sample_size
            for p in plan.collect()
            for c, s in p.strata.items()
        }
        allocations = mixing.allocate_copies(measured_df, plan).collect()
        for row in (row for row in allocations if row.size):
            strata[row.source, floor(2 * log2(row.size + 0.5))].append(row)
        for key, stratum_rows in strata.items():
            sample_size = sample_sizes.get(key, 0)
            scale = sample_size / sum(ceil(sqrt(row.size)) for row in stratum_rows)

            def pareto_rank(row, scale=scale):
                inclusion_prob = min(scale * ceil(sqrt(row.size)), 1)
                return (
                    row.draw
                    / (1 - row.draw)
                    * (1 - inclusion_prob)
                    / (inclusion_prob or 1)
                )

            base_copies = floor(stratum_rows[0].target / stratum_rows[0].source_size)
            extra_copies = [
                row.copies - base_copies
                for row in sorted(stratum_rows, key=pareto_rank)
            ]
            assert extra_copies == [1] * sample_size + [0] * (
                len(stratum_rows) - sample_size
            )
        for source in "ab":
            source_rows = [row for row in allocations if row.source == source]
            assert sum(row.taken for row in source_rows) == pytest.approx(
                source_rows[0].target, rel=0.01
            )
        sizes_by_seed.append(sample_sizes)
    assert sizes_by_seed[0] == sizes_by_seed[1]


def test_targets_match_hand_computed_values(spark):
    docs = documents(
        spark,
        [
            (n, "w " * size, None, s)
            for n, (s, size) in enumerate({"a": 10, "b": 50, "c": 40}.items())
        ],
    )
    targets = {row.source: row.target for row in collect_allocations(docs)}
    assert targets == {
        "a": 20,
        "b": pytest.approx(260 / 3),
        "c": pytest.approx(130 / 3),
    }


def test_sampling_rates_follow_inclusion_probabilities(spark):
    docs = documents(
        spark, [(n, "w " * (1, 4, 400)[n % 2 + 2 * (n == 0)]) for n in range(4000)]
    )
    allocations = collect_allocations(docs, total_share=0.3)
    counts_by_size = Counter(row.size for row in allocations if row.copies)
    assert counts_by_size[400] == 1 and counts_by_size[4] / counts_by_size[
        1
    ] == pytest.approx(2, rel=0.2)


def test_mix_replicates_rows_unchanged_regardless_of_partitioning(spark, rows):
    docs = documents(spark, rows, partitions=5)
    expected = Counter()
    for row in collect_allocations(documents(spark, rows[::-1], partitions=2)):
        expected[row.doc_id, row.text] += row.copies
    mixed_df = mixing.mix(docs)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(row[:2] for row in mixed_df.filter("size = 'kept'").collect())
        == +expected
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_mix_handles_empty_input(spark):
    assert mixing.mix(documents(spark, [])).collect() == []
