"""Encode whole texts with a word-level BPE tokenizer file, one distinct word at a time.

A tokenizer that drops white space encodes a text as the joined ids of its words, so
each task encodes a distinct word once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Words that a Python worker keeps, twice: beyond that, words unseen for long are encoded anew.
MAX_CACHED_WORDS = 300_000

# Trailing signs that are encoded apart from the letters before them.
_SIGNS = b".,;:!?|&%$*#"

# Letters that the tokenizer only turns into lower case before it merges them.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names).

    The content, a few megabytes, travels to the tasks, so executors need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict[bytes, bytes]):
    """Texts to token ids, exactly as the tokenizer encodes the whole text without special tokens.

    Ids are little-endian unsigned 32-bit integers, as ``bytes``.  As a mapping, it holds the ids
    of the words seen so far and encodes a missing one.
    """

    def __init__(self, content: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(content)
        self._model = self._tokenizer.model
        self._older: dict[bytes, bytes] = {}
        # How a byte-level tokenizer spells the letters beyond ASCII.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            stem = word.rstrip(_SIGNS)
            text = stem.decode()
            if not _PLAIN_WORD.fullmatch(text):
                ids = array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
            elif len(stem) < len(word):  # signs are one piece to the tokenizer, so they are cut off after a letter only
                ids = self[stem] + self[word[len(stem):]]
            else:
                tokens = self._model.tokenize(
                    text if text.isascii() and text.islower() else text.lower().translate(self._spelling))
                ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins and the last one ends.

        ``end_id`` is put after each text.  A missing text counts as empty.
        """
        # Special tokens are told by their case; all else is turned into lower case anyway.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        codes, bounds, words = split_words(texts, lower=not special)
        known = [self[word] for word in words]
        sizes = np.fromiter(map(len, known), "i8", len(known)) // 4
        table, firsts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        shift = np.repeat(firsts[codes] - ends[:-1], sizes[codes])
        ids, bounds = table[shift + np.arange(len(shift))], ends[bounds]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Split texts at ASCII white space: a number for each word, where each text begins, the words.

    ``lower`` turns A-Z into lower case first.  A missing text has no words.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = split.flatten().dictionary_encode()
    codes, bounds = words.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
    if (empty := words.dictionary.index(b"" if pa.types.is_binary(words.dictionary.type) else "").as_py()) >= 0:
        real = codes != empty  # an empty text is split into one empty word
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return codes, bounds, words.dictionary.cast(pa.binary()).to_pylist()


def text_slices(column: pa.Array, size: int = 8_000_000) -> Iterator[slice]:
    """Cut a column of texts into runs of rows of about ``size`` bytes, so that memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) + 1)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield slice(start, stop)
        start = stop


_encoders: dict[int, WordEncoder] = {}


def encoder_for(content: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task with the words it has seen."""
    key = hash(content)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(content)
    return _encoders[key]


def forget_words() -> None:
    """Free the encoder that this Python worker has kept, once later tasks no longer encode."""
    _encoders.clear()
