from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterbook.llm import minhash, near_duplicates
from meterbook.llm.components import connected_components
from meterbook.llm.minhash import SimilarityConfig
from meterbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    enumerate_texts,
    generate_text,
    split_words,
)


def reference_clusters(texts, threshold_percent):
    """Return each text's shingle count and its cluster's lowest index, comparing all pairs."""
    shingle_sets = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and set_b
            and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingles), label)
        for shingles, label in zip(shingle_sets, labels, strict=True)
    ]


@pytest.mark.parametrize(
    "block_weight", [400_000, 12_000], ids=["whole buckets", "split buckets"]
)
def test_clusters_match_brute_force(spark, block_weight):
    variants = [
        replace_random_words(generate_text(1, 150), seed, seed % 5)
        for seed in range(90)
    ]
    chain = [generate_text(2, 120)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 1))
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ppqq", (24, 21, 23, 20), strict=True)
    ]
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *chain[::-1],
        *boundary_texts,
        long_text,
        replace_random_words(long_text, 0, 300),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate_texts(texts))
    results = (
        find_near_duplicates(docs, SimilarityConfig(85), block_weight)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_shingles, row.component_id) for row in results
    ] == reference_clusters(texts, 85)
    assert all(row.is_keeper == (row.doc_id == row.component_id) for row in results)


def make_templated_text(seed, num_suffix_words):
    return f"{generate_text(0, 170)} {generate_text(seed + 1, num_suffix_words)}"


def test_texts_sharing_only_a_template_are_not_paired_across_blocks(spark, monkeypatch):
    tile_row_counts = []
    original_links_in = near_duplicates._links_in

    def spy_links_in(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links_in(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links_in", spy_links_in)
    docs = documents(
        spark, enumerate_texts([make_templated_text(seed, 30) for seed in range(400)])
    )
    assert (
        find_near_duplicates(docs, SimilarityConfig(80), 50_000)
        .filter("NOT is_keeper")
        .isEmpty()
    )
    assert (
        tile_row_counts[0] <= 400 * minhash.NUM_HASHES // SimilarityConfig(80).band_rows
        and tile_row_counts[1] == 0
    )


def test_finds_all_matches_among_texts_sharing_a_template(spark):
    # Two texts match if their suffixes total at most 41 words; only the last text is short enough.
    texts = [make_templated_text(seed, 21 + seed % 5 * 7) for seed in range(150)]
    texts += [replace_random_words(text, 0, 1) for text in texts[2:5]] + [
        make_templated_text(999, 20)
    ]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate_texts(texts)), SimilarityConfig(80), 4096
    )
    expected = reference_clusters(texts, 80)
    assert (
        clusters_df.sort("doc_id").select("n_shingles", "component_id").collect()
        == expected
    )
    assert sum(label == 0 for _, label in expected) == 31


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (None, text_a),
        (5, replace_random_words(text_a, 0, 1)),
        (5, text_b),
        (5, text_b),
        (None, text_c),
        (None, None),
    ]
    docs = documents(
        spark, [*rows, (8, text_a), (8, replace_random_words(text_b, 0, 1)), (9, "")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        [*rows[1:3], *rows[4:], (9, "")], key=repr
    )


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def make_pair_signatures(num_shared_shingles):
        texts = [
            " ".join(f"w{pair}-{n}" for n in range(size))
            for pair in range(200)
            for size in (204, num_shared_shingles + 4)
        ]
        return minhash.truncate_signatures(
            minhash.compute_signatures(minhash.compute_shingle_sets(pa.array(texts), 5))
        )

    def count_candidate_pairs(signatures):
        pair_starts = range(0, len(signatures), 2)
        return sum(
            len(
                SimilarityConfig(85).survivors(
                    signatures[a], signatures, np.array([a + 1])
                )
            )
            for a in pair_starts
        )

    assert count_candidate_pairs(make_pair_signatures(170)) == 200
    assert count_candidate_pairs(make_pair_signatures(110)) == 0


def test_lower_miss_probability_prunes_less_and_uses_more_bands():
    strict = SimilarityConfig(85, miss_probability=1e-9)
    loose = SimilarityConfig(85, miss_probability=1e-2)
    assert strict.band_rows < loose.band_rows
    assert all(np.less(strict.least_matches, loose.least_matches))


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
    ]
    component_ids = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
