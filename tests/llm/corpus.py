"""Synthetic test documents, including edge cases."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "size",
    "draw",
    "plan",
    "copy",
    "row",
    "row_key",
    "spans",
    "host",
    "n_words",
]

_SYLLABLES = {
    "xa": ["ka", "ri", "mo", "ta", "nu", "shi", "ye", "wo", "ze"],
    "xb": ["sch", "ung", "ver", "lich", "ei", "ß", "keit", "ö", "pf"],
    "xc": ["eau", "é", "oi", "que", "ç", "elle", "aux", "è", "ment"],
}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One TWO three",
    "one two three",
    "no break wide \x1cunit\x85next \x00nul",
    "😀 日本語 İstanbul ΟΔΟΣ é ́x it's <|endoftext|> 12 345",
    "a" * 3000,
    "ab " * 700,
    "#*$%&|<> x\nx\n\n \nx\r\nx\n \n",
]


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, None, None), strict=False))
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)
    return df.selectExpr("*", *(f"'kept' AS {name}" for name in CONFLICTING_COLUMNS))


def enumerate_texts(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))
