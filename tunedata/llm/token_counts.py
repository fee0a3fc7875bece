"""Token counts of whole texts under a byte-level BPE vocabulary, by array merging.

New words of a batch are cut into units by the tokenizer file's own split rule
and held end to end in one array of symbols. In every round each unit applies
its lowest-rank pair at all its places at once; units without a known pair
leave the arrays. What is left of a unit are its tokens. Counts are kept per
word, so a word costs its merges once per task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tunedata.llm.token_ids import MAX_WORD_CHARS, MAX_WORDS, SETTLED, byte_letters, plain_lines

NO_PAIR = np.iinfo(np.int32).max


class MergeTable:
    """The merges of a byte-level BPE model as sorted arrays."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, vocab = spec["model"], spec["model"]["vocab"]
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        self.byte_symbols = np.array([vocab[c] for _, c in sorted(byte_letters().items())], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def count(self, units: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty unit."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        counts, unit = sizes.copy(), np.repeat(np.arange(len(units)), sizes)
        symbols = self.byte_symbols[np.frombuffer(b"".join(units), np.uint8)]
        # rank[i] is that of the pair (i, i + 1); the last symbol of a unit has none.
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        inside = np.flatnonzero(unit[:-1] == unit[1:])
        rank[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            lengths = np.diff(np.r_[starts, len(unit)])
            lowest = np.minimum.reduceat(rank, starts)
            counts[unit[starts]] = lengths
            going = np.repeat(lowest != NO_PAIR, lengths)
            if not going.all():
                lowest, lengths = lowest[lowest != NO_PAIR], lengths[lowest != NO_PAIR]
                symbols, unit, rank = symbols[going], unit[going], rank[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run such as "aaa" the pair applies to every second place, from the left.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))  # places after the merged partners are gone
            symbols, unit, rank = symbols[stay], unit[stay], rank[stay]
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < len(unit)]
            changed = changed[unit[changed] == unit[changed + 1]]
            rank[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        return counts


class TokenCounter:
    """Token counts of texts, with the counts of known words kept between batches."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.merges = MergeTable(tokenizer_json)
        added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> dict[str, int]:
        """Counts of ``words``: one for each added token in them, and the tokens of their units."""
        number: dict[bytes, int] = {}
        owner, units, fixed = [], [], []
        for k, word in enumerate(words):
            if word.lstrip(" ").isalpha() and max(word) < SETTLED and word.rfind(" ") < 1:
                found, special = [word], 0
            else:
                rest = self.added.split(word)
                found, special = [p[a:b] for p in rest if p for _, (a, b) in self.split(p)], len(rest) - 1
            fixed.append(special)
            for unit in found:
                owner.append(k)
                units.append(number.setdefault(unit.encode(), len(number)))
        totals = np.array(fixed, np.int64)
        if number:
            np.add.at(totals, owner, self.merges.count(list(number))[units])
        return dict(zip(words, totals.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        cut = []
        for text in texts:
            lines = plain_lines(text) if text else []
            if lines is None:
                cut.append([text])
            else:  # no token crosses a single space or line break between two words
                words = ["\n"] * (len(lines) - 1)
                for line in lines:
                    first, *others = line.split(" ")
                    words += [first] if first else []
                    words += [" " + w for w in others]
                cut.append(words)
        known = self.known
        new = list({w for words in cut for w in words if w not in known})
        known.update(self._learn(new))
        counts = [sum(map(known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                del known[word]
        if len(known) > MAX_WORDS:
            known.clear()
        return counts


def count_tokens(documents: DataFrame, tokenizer_json: str, *, limit: int = 1024, batch: int = 500) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per document.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has no bytes and no tokens. Rows with null or repeated doc ids each get their
    own result row. No truncation, padding or added begin and end tokens.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json)
        for rows in batches:
            for at in range(0, rows.num_rows, batch):
                part = rows.slice(at, batch)
                texts = part["text"]
                tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], size, tokens, pc.greater(tokens, limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    )
