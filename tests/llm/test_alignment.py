import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterbook.llm import alignment, queries
from meterbook.llm.alignment import (
    ALIGNMENT_SCHEMA,
    TOKEN_LINKS_SCHEMA,
    align_tokens,
    count_token_pairs,
    add_link_support,
)
from meterbook.llm.token_shards import tokenizer_file
from meterbook.llm.vocabularies import VocabularyFile
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, enumerate_texts, generate_text
from tests.support import as_dict, to_multiset

TOKENIZER_FILES = [
    tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
]
COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a ▁ b",
    "<s> <0x41> </s>",
    "x  y   z ",
    generate_text(1, 3000, "xb"),
]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def reference_tokenize(text):
    """Encode the whole text with each tokenizer and return the token IDs and byte lengths."""
    tokenizer_a, tokenizer_b = tokenizers()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = [tokenizer_b.id_to_piece(token_id).replace("▁", " ") for token_id in ids_b]
    bytes_b = [
        bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.encode()
        for p in pieces
    ]
    if not text or b"".join(bytes_b) != f" {text}".encode():
        return [([], [])] * 2
    # A byte-level BPE token has one character per byte.
    return [
        (encoding_a.ids, list(map(len, encoding_a.tokens))),
        (ids_b, list(map(len, bytes_b))),
    ]


def map_bytes_to_tokens(encodings):
    """Return each encoding's token index for every byte, and the token boundaries they share."""
    byte_maps = [
        [i for i, length in enumerate(lengths) for _ in range(length)]
        for _, lengths in encodings
    ]
    return byte_maps, sorted(
        set.intersection(*({0, *accumulate(lengths)} for _, lengths in encodings))
    )


def plain_alignment(text):
    """Compute a text's alignment counts, groups and links byte by byte."""
    (ids_a, _), (ids_b, _) = encodings = reference_tokenize(text)
    byte_maps, boundaries = map_bytes_to_tokens(encodings)
    links = [(ids_a[i], ids_b[j]) for i, j in set(zip(*byte_maps, strict=True))]
    groups = ";".join(
        "|".join(
            ",".join(map(str, ids[byte_map[start] : byte_map[end - 1] + 1]))
            for (ids, _), byte_map in zip(encodings, byte_maps, strict=True)
        )
        for start, end in pairwise(boundaries)
    )
    return (len(ids_a), len(ids_b), len(boundaries) - 1, len(links)), groups, links


def reference_alignment(texts):
    alignments = list(map(plain_alignment, texts))
    pair_counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return pair_counts, [
        (
            *counts,
            sum(pair_counts[p] == max_counts[p[0]] for p in links),
            sum(map(pair_counts.get, links)),
            groups,
        )
        for counts, groups, links in alignments
    ]


@pytest.mark.parametrize("most_broadcast", [10**6, 0], ids=["broadcast", "joined"])
def test_edge_case_and_duplicate_rows_match_reference(spark, most_broadcast):
    rows = [
        *enumerate_texts(TEXTS),
        (None, "one two"),
        (None, "one two"),
        (3, "another text"),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS n_a", "1 AS pair", "1 AS n_best"
    )
    aligned_df = align_tokens(
        docs_df.selectExpr("*", "1 AS documents"), *TOKENIZER_FILES
    )
    expected_counts, expected = reference_alignment([text for _, text in rows])
    pairs_df = count_token_pairs(aligned_df)
    assert as_dict(pairs_df, "a_id", "b_id", "documents") == expected_counts
    result_df = add_link_support(aligned_df, pairs_df, most_broadcast)
    assert to_multiset(
        result_df, "doc_id", "row", *COUNT_COLUMNS, "n_best", "count_sum", "groups"
    ) == Counter(
        (row[0], "kept", *result) for row, result in zip(rows, expected, strict=True)
    )


def test_links_and_boundaries_match_bytewise_reference(spark):
    docs_df = documents(spark, enumerate_texts(TEXTS * 2)).selectExpr(
        "*", "'replaced' AS cuts"
    )
    actual = align_tokens(docs_df, *TOKENIZER_FILES, with_links=True).collect()
    assert len(actual) == 2 * len(TEXTS)
    for row in actual:
        byte_maps, boundaries = map_bytes_to_tokens(
            encodings := reference_tokenize(row.text)
        )
        expected_links = [
            (*link, overlap)
            for link, overlap in Counter(zip(*byte_maps, strict=True)).items()
        ]
        assert [row.ids_a, row.ids_b] == [
            ids for ids, _ in encodings
        ] and row.cuts == boundaries[1:]
        assert (
            list(zip(row.at_a, row.at_b, row.overlaps, strict=True)) == expected_links
        )
    null_text_df = align_tokens(
        documents(spark, [(1, None)]), *TOKENIZER_FILES, with_links=True
    )
    assert null_text_df.select(TOKEN_LINKS_SCHEMA.names).collect() == [([],) * 6]


def test_tied_pairs_are_all_marked_best(spark):
    pairs_df = count_token_pairs(
        align_tokens(
            documents(spark, [(1, "2015"), (2, "2015 of 2015")]), *TOKENIZER_FILES
        )
    )
    (year_token_id,) = tokenizers()[0].encode(" 2015").ids
    # Tokenizer B encodes the space and each digit as separate tokens.
    assert to_multiset(
        pairs_df.filter(f"a_id = {year_token_id}"), "documents", "is_best"
    ) == {(2, True): 5}


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no row", "no token"])
def test_handles_input_without_links(spark, rows):
    aligned_df = align_tokens(documents(spark, rows), *TOKENIZER_FILES)
    result_df = add_link_support(aligned_df, count_token_pairs(aligned_df)).select(
        "n_links", "count_sum", "groups"
    )
    assert result_df.collect() == [(0, 0, "")] * len(rows)


BROADCAST_STUB = SimpleNamespace(
    value=[VocabularyFile.read(file) for file in TOKENIZER_FILES]
)
TEXT_FRAGMENTS = [*" " * 6, *"\n\t\r\x0b\x1c\x85\xa0   　﻿\x7f'a1.é日😀▁", "'s", "the"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    batches = alignment._align_texts(BROADCAST_STUB, pa.array(texts, pa.string()))
    rows = [
        row
        for batch in batches
        for row in pa.table(batch, ALIGNMENT_SCHEMA).to_pylist()
    ]
    actual = [(tuple(map(row.get, COUNT_COLUMNS)), row["groups"]) for row in rows]
    assert actual == [plain_alignment(text)[:2] for text in texts]


def test_token_alignment_query_matches_reference(spark, small_data):
    docs_table = pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")
    _, expected = reference_alignment(docs_table["text"].to_pylist())
    actual = queries.token_alignment(spark, small_data).orderBy("doc_id").collect()
    assert [row[1:] for row in actual] == [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in expected
    ]
