import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.arrays import pack, pack_runs, unpack, unpack_runs
from meterbook.llm.words import Words, word_hashes
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab é\n\x0b ", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(0, 3))
def test_words_match_regex_split_for_sliced_arrays(texts, offset):
    words = Words.of(pa.array(texts, pa.string())[offset:])
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    words_by_text = [
        decoded_words[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert words_by_text == [split_words(text) for text in texts[offset:]]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-(2**63), 2**63 - 1))))
def test_pack_unpack_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(*columns), 2), columns)
    assert np.array_equal(unpack_runs(pack_runs(*columns), 1), columns)


TEXT_FRAGMENTS = ["a", "\0", "é", " ", "\n", "abcdefgh", "hgfedcba", "a" * 8]


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, bounds = word_hashes(pa.array(texts, pa.string()))
    words_by_text = [(text or "").split() for text in texts]
    pairs = set(
        zip(
            (word for words in words_by_text for word in words),
            hashes.tolist(),
            strict=True,
        )
    )
    assert (bounds[1:] - bounds[:-1]).tolist() == list(map(len, words_by_text))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))
