"""Tokenizers whose tokens stand for exact bytes, so that two of them can be laid side by side.

Both kinds encode a space and then the text. A corpus repeats its words, so a batch of texts is cut
where neither kind can put a token across the cut, and each distinct word is encoded once.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterbook.llm.arrays import lengths_to_offsets
from meterbook.llm.tasks import split_by_weight
from meterbook.llm.words import from_utf8_buffers, to_utf8_buffers

# Bounds what is broadcast.
MAX_FILE_BYTES = 64 * 1024**2
# The libraries take some hundred bytes for each token of a call.
_ENCODE_BATCH_BYTES = 128 * 1024
# How SentencePiece writes a space.
_SPACE_MARK = "▁"
# A byte-level vocabulary writes these bytes as the characters of the same numbers, and the others,
# in order, as the characters from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(0x100 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}
# The bytes with which some kind of white space begins in UTF-8.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class VocabularyFile(NamedTuple):
    """A byte-level ``.json`` of the tokenizers library, or a SentencePiece ``.model``."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "VocabularyFile":
        """Read a file that only the submitting process need see."""
        file = Path(path)
        if file.suffix not in _LOADERS or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        return cls(file.suffix, file.read_bytes())


class EncodedTexts(NamedTuple):
    """The ``ids`` of texts in a row, the ``bounds`` between them, and which spell their text."""

    ids: np.ndarray
    bounds: np.ndarray
    faithful: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each id, and a function from texts that begin with a space to their ids."""

    spellings: pa.Array
    ids_of: Callable[[list[str]], Sequence[Sequence[int]]]
    # Whether the ids of a text are those of its words, one after the other.
    by_words: bool

    @property
    def widths(self) -> np.ndarray:
        """The number of bytes of each id."""
        return pc.binary_length(self.spellings).to_numpy()

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode texts that begin with a space, and compare their tokens' bytes with their own."""
        ids, counts = [np.zeros(0, np.int32)], []
        for start, end in split_by_weight(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            found = self.ids_of(
                texts[start:end].cast(pa.large_string()).to_numpy(False).tolist()
            )
            counts += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        ids = np.concatenate(ids)
        bounds = lengths_to_offsets(np.array(counts, np.int64))
        data, ends = to_utf8_buffers(self.spellings.take(ids))
        faithful = pc.equal(from_utf8_buffers(data, ends[bounds]), texts)
        return EncodedTexts(ids, bounds, faithful.to_numpy(zero_copy_only=False))


@lru_cache(maxsize=4)
def open_vocabulary(file: VocabularyFile) -> Vocabulary:
    """Load a file's tokenizer; a worker keeps a few."""
    return _LOADERS[file.suffix](file.content)


def pre_tokenize(texts: pa.Array, split: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """A space and each text, cut before its single spaces if ``split``, and the bounds of texts.

    A null or empty text has no piece.
    """
    data, offsets = to_utf8_buffers(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], ord(" "))
    offsets = offsets + lengths_to_offsets(filled)
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    if split:
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        starts[
            spaces[
                (data[spaces - 1] != ord(" ")) & ~_MAYBE_WHITESPACE[data[spaces + 1]]
            ]
        ] = True
    cuts = np.flatnonzero(starts)
    return from_utf8_buffers(data, cuts).dictionary_encode(), np.searchsorted(
        cuts, offsets
    )


def _load_byte_level(content: bytes) -> Vocabulary:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    settings = json.loads(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    entries = (
        tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size())
    )
    spellings = [
        (
            bytes(map(_CHAR_TO_BYTE.get, entry))
            if set(entry) <= _CHAR_TO_BYTE.keys()
            else entry.encode()
        )
        for entry in entries
    ]
    splitter = settings.get("pre_tokenizer") or {}
    by_words = (
        (splitter.get("type"), splitter.get("use_regex", True)) == ("ByteLevel", True)
        and not settings.get("normalizer")
        and all(token["special"] for token in settings.get("added_tokens", []))
    )

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Vocabulary(pa.array(spellings, pa.large_binary()), ids_of, by_words)


def _load_sentencepiece(content: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=content)
    pieces = (model.id_to_piece(n).replace(_SPACE_MARK, " ") for n in range(len(model)))
    spellings = [
        bytes([int(piece[1:-1], 16)]) if model.is_byte(n) else piece.encode()
        for n, piece in enumerate(pieces)
    ]
    by_words = not any(re.search(b"[^ ] ", spelling) for spelling in spellings)

    def ids_of(texts: list[str]) -> list[list[int]]:
        """The model adds the first space itself."""
        return model.encode([text[1:] for text in texts], num_threads=1)

    return Vocabulary(pa.array(spellings, pa.large_binary()), ids_of, by_words)


_LOADERS = {".json": _load_byte_level, ".model": _load_sentencepiece}
