import pytest
import zstandard

from meterbook.llm import language_id
from meterbook.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, enumerate_texts, generate_text

LANGUAGES = ["xa", "xb", "xc"]


def labelled(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (None, None, "empty"),
        (1, "12 34", "digits"),
        (2, generate_text(0, 50), None),
    ]
    return train_dictionaries(
        documents(spark, labelled(range(150), 60) * 2 + invalid_rows)
    )


def predict_languages(spark, dictionaries, texts):
    predictions_df = identify_languages(
        documents(spark, enumerate_texts(texts)), dictionaries
    ).orderBy("doc_id")
    return [
        tuple(row)
        for row in predictions_df.select("lang_pred", "score", "rejected").collect()
    ]


@pytest.mark.parametrize("words", [8, 200])
def test_identifies_language_of_held_out_texts(spark, dictionaries, words):
    rows = labelled(range(1000, 1150), words)
    predictions = predict_languages(
        spark,
        dictionaries,
        [text.upper() for _, text, _ in rows[:3]] + [r[1] for r in rows[3:]],
    )
    is_correct = [
        lang == row[2] and not rejected
        for (lang, _, rejected), row in zip(predictions, rows, strict=True)
    ]
    assert sum(is_correct) >= 0.97 * len(rows)


def reference_prediction(text, dictionaries):
    """Predict the language of a single text, using a new compressor for each chunk."""
    data = text.lower().encode()
    params = language_id._COMPRESSION_PARAMS
    sizes = dict.fromkeys(dictionaries, 0)
    for language, sample in dictionaries.items():
        for start in range(0, len(data), 2048):
            zstd_dict = zstandard.ZstdCompressionDict(
                sample, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            )
            sizes[language] += len(
                compressor.compress(data[start : start + 2048] + bytes(32))
            )
    (best_size, language), (second_size, _), *_ = sorted(
        (size, lang) for lang, size in sizes.items()
    )
    return language, 1 - best_size / second_size, 1 - best_size / second_size < 0.005


def test_predictions_match_reference_across_text_lengths(spark, dictionaries):
    lengths = [1, 2, 5, *range(40, 80, 3), 300, 310, 2000]
    texts = [
        generate_text(num_words, num_words, LANGUAGES[num_words % 3])
        for num_words in lengths
    ]
    assert predict_languages(spark, dictionaries, texts) == [
        reference_prediction(t, dictionaries) for t in texts
    ]


def test_training_ignores_doc_ids_and_duplicates(spark):
    rows = labelled(range(90), 200)
    altered_rows = [(-n, *row) for n, *row in rows] + [
        (n, *rows[0][1:]) for n in range(20_000)
    ]
    first, second = (
        train_dictionaries(documents(spark, r), 10) for r in (rows, altered_rows)
    )
    assert first == second


def test_prediction_uses_entire_text(spark, dictionaries):
    mostly_xb_text = (
        generate_text(1, 20_000, "xa") + " " + generate_text(2, 60_000, "xb")
    )
    assert predict_languages(spark, dictionaries, [mostly_xb_text])[0][0] == "xb"


def test_handles_edge_case_texts_and_low_margins(spark, dictionaries):
    assert sorted(dictionaries) == LANGUAGES
    predictions = predict_languages(
        spark, dictionaries, ["1 + 2 😀", "Привет мир " * 9, *EDGE_CASE_TEXTS]
    )
    assert predictions[:5] == [
        ("und", 0, True),
        ("xa", 0, True),
        *[("und", 0, True)] * 3,
    ]
    assert all(
        lang in LANGUAGES and 0 <= score <= 1 for lang, score, _ in predictions[5:]
    )


def test_training_sample_is_bounded_and_ignores_row_order(spark):
    rows = labelled(range(90), 200)
    first, second = (
        train_dictionaries(documents(spark, r), 5, 100) for r in (rows, rows[::-1])
    )
    assert first == second and all(
        len(text.decode()) <= 5 * 101 for text in first.values()
    )


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    assert predict_languages(spark, {"xa": dictionaries["xa"]}, [generate_text(7, 40)])[
        0
    ][::2] == ("xa", False)
    assert predict_languages(
        spark, train_dictionaries(documents(spark, [])), ["text"]
    ) == [("und", 0, True)]
    assert predict_languages(spark, dictionaries, []) == []


def test_drop_unidentified_leaves_remaining_rows_unchanged(spark, dictionaries):
    docs = documents(
        spark, [(None, generate_text(5, 40)), (None, generate_text(5, 40)), (3, None)]
    )
    assert (
        drop_unidentified(docs, dictionaries).collect()
        == docs.filter("text IS NOT NULL").collect()
    )
