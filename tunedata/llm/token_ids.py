"""Token ids of whole texts from a BPE ``tokenizers`` file, memoised per word.

A byte-level tokenizer never merges across a single space or line break between
two words, so a text's ids are its words' ids end to end. Each distinct word
is encoded by the library once per task; texts with other white space are
encoded whole. A tokenizer that drops white space is simpler still: there every
word stands alone.
"""

from __future__ import annotations

import string
from array import array

import numpy as np
import pyarrow as pa

MAX_WORDS, MAX_WORD_CHARS = 500_000, 200
MAX_LONE_WORDS = 300_000
#: Letters below this code point are letters in every version of Unicode.
SETTLED = "ɐ"
#: ASCII marks; those after a word's letters are one unit of the split.
MARKS = string.punctuation


def plain_lines(text: str) -> list[str] | None:
    """The lines of a text whose only white space is single spaces and line breaks, else null."""
    if "  " in text or " \n" in text or "\n " in text or "\n\n" in text:
        return None
    lines = text.split("\n")
    return lines if all(map(str.isprintable, lines)) else None


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Words(dict):
    """Ids (little-endian unsigned 32-bit) of words that follow ``prefix``.

    ``bare`` holds those that follow nothing; without it, these are they.
    """

    def __init__(self, tokenizer, prefix: str = "", bare: _Words | None = None):
        super().__init__()
        self.bare = self if bare is None else bare
        self.tokenizer, self.prefix, self.letters = tokenizer, prefix, byte_letters()
        self.start, self.tokenize = prefix.translate(self.letters), tokenizer.model.tokenize
        self.turned_away = 0

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        plain = stem.isascii()
        if not stem.isalpha() or not (plain or max(stem) < SETTLED):
            ids = self.whole(self.prefix + word)
        elif len(stem) < len(word):
            ids = self[stem] + self.bare[word[len(stem) :]]
        else:  # one unit of the split: straight to the merges
            letters = word if plain else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenize(self.start + letters)]).tobytes()
        if len(self) < MAX_WORDS:
            if len(word) <= MAX_WORD_CHARS:
                self[word] = ids
        else:  # early words are the common ones; start again only after many others
            self.turned_away += 1
            if self.turned_away > 4 * MAX_WORDS:
                self.clear()
                self.turned_away = 0
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """``encode(text)`` gives the text's ids as little-endian unsigned 32-bit bytes.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``
    without truncation or padding; a null text has none.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = _plain_tokenizer(tokenizer_json)
        self.first = _Words(tokenizer)
        self.spaced = _Words(tokenizer, " ", self.first)
        self.newline = self.first.whole("\n")

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        lines = plain_lines(text)
        if lines is None:
            return self.first.whole(text)
        first, spaced, found = self.first, self.spaced.__getitem__, []
        for line in lines:
            words = line.split(" ")
            found.append((first[words[0]] if words[0] else b"") + b"".join(map(spaced, words[1:])))
        return self.newline.join(found)

    @classmethod
    def shared(cls, tokenizer_json: str) -> TextEncoder:
        """The encoder of this worker process, whose known words serve all its tasks."""
        known = getattr(cls, "_shared", None)  # set in workers only, so it is never shipped
        if not known or known[0] != tokenizer_json:
            known = cls._shared = (tokenizer_json, cls(tokenizer_json))
        return known[1]


class _LoneWords(dict):
    """Ids (little-endian unsigned 32-bit) of words under a tokenizer that ignores case and white space."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.letters = tokenizer, byte_letters()

    def __missing__(self, word: str) -> bytes:
        lowered = word.lower()
        stem = lowered.rstrip(MARKS)
        marks = lowered[len(stem) :]
        if stem and not (stem.isalpha() and max(stem) < SETTLED):
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif stem and (marks or word != stem):
            return self[stem] + (self[marks] if marks else b"")
        else:  # letters alone or marks alone are one unit of the split: straight to the merges
            unit = lowered if lowered.isascii() else lowered.encode().decode("latin-1").translate(self.letters)
            found = [t.id for t in self.tokenizer.model.tokenize(unit)]
        ids = array("I", found).tobytes()
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= MAX_LONE_WORDS:
                self.clear()
            self[word] = ids
        return ids


class LoneWordEncoder:
    """``encode(text)`` as ``TextEncoder`` has it, for tokenizers that ignore case and white space."""

    def __init__(self, tokenizer_json: str):
        self.words = _LoneWords(_plain_tokenizer(tokenizer_json))

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.words.__getitem__, filter(None, words)))


def _plain_tokenizer(tokenizer_json: str):
    """The library's tokenizer, set to return every id of a text and no more."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_lists(pieces: list[bytes]) -> pa.ListArray:
    """Encoded pieces as one column of id lists, without an object for every id."""
    ends = np.cumsum([0, *map(len, pieces)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(pieces), "<i4")))


def read_tokenizer(path: str) -> str:
    """The text of a ``tokenizers`` JSON file, to be shipped to tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
