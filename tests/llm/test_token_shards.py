import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterbook.llm import repair, token_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, enumerate_texts, generate_text


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=6), max_size=5), st.data()
)
def test_decodes_arbitrary_shard_range(phrases, data):
    ids = np.array(
        [9, *(token for phrase in phrases for token in phrase * 400)], np.uint32
    )
    shard_bytes = repair.encode_shard(pa.array([7]), np.array([len(ids)]), ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        repair.ShardReader(pa.BufferReader(shard_bytes)).read(start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_most_frequent_pair_becomes_rule_and_rules_nest():
    grammar, sequence = repair.compress(
        np.array([5, 8, 9] * 5 + [5, 8] * 2 + [7], np.uint32)
    )
    assert grammar.terminals.tolist() == [5, 7, 8, 9]
    assert grammar.rules.tolist() == [[0, 2], [4, 3]]
    assert grammar.lengths.tolist() == [1, 1, 1, 1, 2, 3]
    assert sequence.tolist() == [5] * 5 + [4, 4, 1]


def test_compression_continues_past_small_gains_and_two_byte_symbol_limit():
    passage = np.arange(30_000, dtype=np.uint32)
    ids = np.concatenate(
        [*[passage] * 5, np.random.default_rng(0).permutation(20_000) + 30_000]
    )
    grammar, sequence = repair.compress(ids)
    # The passage compresses to a single symbol, and nothing else repeats.
    assert (len(grammar.rules), len(sequence)) == (29_999, 5 + 20_000)
    assert np.array_equal(grammar.expand(sequence), ids)


@pytest.mark.parametrize("distinct", [1, 40_000, 70_000])
def test_runs_and_large_alphabets_compress_and_round_trip(distinct):
    ids = np.tile(np.arange(distinct, dtype=np.uint32) * 3, 420_000 // distinct)
    grammar, sequence = repair.compress(ids)
    assert len(sequence) < 0.75 * len(ids)
    assert np.array_equal(grammar.expand(sequence), ids)
    shard_bytes = repair.encode_shard(
        pa.array([None], pa.int64()), np.array([len(ids)]), ids
    )
    assert np.array_equal(
        repair.ShardReader(pa.BufferReader(shard_bytes)).read(5000, 9000),
        ids[5000:9000],
    )


@pytest.mark.parametrize(
    ("vocabulary", "by_words"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_documents_round_trip_in_order_and_match_tokenizer_ids(
    spark, tmp_path, vocabulary, by_words
):
    tokenizer_path = token_shards.tokenizer_file(vocabulary)
    rows = enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *(generate_text(seed, 300) for seed in range(40)),
        ]
    )
    rows += [rows[5], (None, "no id"), (-4, "first")]
    manifest_df = token_shards.write_shards(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path,
        1,
        by_words,
        shard_tokens=5000,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected, token_stream = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(token_stream), ids))
        token_stream += ids

    def unpack_ids(ids: bytes) -> list[int]:
        return np.frombuffer(ids, "<u4").tolist()

    actual = token_shards.read_documents(manifest_df).orderBy("start").collect()
    assert [(row.doc_id, row.start, unpack_ids(row.ids)) for row in actual] == expected
    assert manifest_df.count() > 3

    ranges = [
        (0, 1),
        (900, len(token_stream) - 900),
        (len(token_stream) - 3, len(token_stream) + 9),
        (5, 5),
        (None, 3),
    ]
    ranges_df = spark.createDataFrame(ranges, "start long, stop long")
    range_rows = token_shards.read_ranges(manifest_df, ranges_df, stride=1000).collect()
    assert {row[:2]: unpack_ids(row.ids) for row in range_rows} == {
        (start, stop): token_stream[start:stop] for start, stop in ranges[:3]
    }


def test_empty_input_produces_no_shards(spark, tmp_path):
    tokenizer_path = token_shards.tokenizer_file("word_bpe_49k.json")
    manifest_df = token_shards.write_shards(
        documents(spark, []), str(tmp_path), tokenizer_path, 1
    )
    assert token_shards.read_documents(manifest_df).collect() == []


@pytest.fixture(scope="module")
def encoder():
    with open(
        token_shards.tokenizer_file("word_bpe_49k.json"), encoding="utf-8"
    ) as file:
        return token_shards._CachingEncoder(file.read())


TEXT_FRAGMENTS = [
    *"aIJséÉßÿÞ×µ.,!&' \n\x0b\x1c\x85 ̌̇ΣΩ1<|",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    batch = pa.array(texts, pa.string())
    for actual, expected in zip(
        encoder.by_words(batch), encoder.whole(batch), strict=True
    ):
        assert actual.tolist() == expected.tolist()
