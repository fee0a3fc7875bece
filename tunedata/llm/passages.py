"""Finding and removing benchmark passages in a corpus, with an FM-index per shard of text.

Each task turns its texts into word numbers and builds an FM-index over them: the
Burrows-Wheeler transform of the words, held in a wavelet matrix that answers how
often a word occurs before a row. All benchmark phrases are searched backwards at
once, their places come from sampled suffix positions, and overlapping places
merge into spans. Only runs of benchmark words long enough to hold a phrase enter
the index; no other place can match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
SAMPLE_EVERY = 8
#: Bytes of benchmark text searched in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Words of text in one index.
SHARD_WORDS = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Symbol 0 separates: each one differs from all others."""
    n = len(symbols)
    breaks = symbols == 0
    rank = symbols + int(breaks.sum())
    rank[breaks] = np.arange(int(breaks.sum()))
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search and location of phrases in a sequence of word numbers.

    ``symbols`` ends with the separator 0; phrases hold no separator.
    """

    def __init__(self, symbols: np.ndarray):
        n, order = len(symbols), suffix_order(symbols)
        transform = symbols[order - 1]
        self.size, self.transform = n, transform
        self.first = np.r_[0, np.cumsum(np.bincount(symbols))]
        self.ones, self.zeros = [], []
        row = transform
        for level in reversed(range(int(symbols.max()).bit_length())):
            bit = (row >> level) & 1
            self.ones.append(np.r_[0, np.cumsum(bit)])
            self.zeros.append(n - int(bit.sum()))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        # A walk to the left ends at a sampled row, and never crosses a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (transform == 0)
        self.sampled, self.sample_number = sampled, np.cumsum(sampled) - 1
        self.positions = order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start, end = np.zeros_like(row), row
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (symbol >> (len(self.ones) - 1 - level)) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases (rows of symbols) that occur, with the first and last-but-one suffix row of each."""
        live = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size)
        for step in range(phrases.shape[1]):
            symbol = phrases[live, np.maximum(lengths[live] - 1 - step, 0)]
            more = lengths[live] > step
            base = self.first[symbol]
            low = np.where(more, base + self.rank(symbol, low), low)
            high = np.where(more, base + self.rank(symbol, high), high)
            found = low < high
            live, low, high = live[found], low[found], high[found]
        return live, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        going = np.flatnonzero(~self.sampled[rows])
        while len(going):
            symbol = self.transform[rows[going]]
            rows[going] = self.first[symbol] + self.rank(symbol, rows[going])
            steps[going] += 1
            going = going[~self.sampled[rows[going]]]
        return self.positions[self.sample_number[rows]] + steps


class Phrases:
    """The windows of ``size`` words of benchmark items; a shorter item is one phrase."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            codes = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for at in range(max(len(codes) - size, 0) + 1) if codes else ():
                owners.setdefault(tuple(codes[at : at + size]), set()).add(item)
        self.items = [sorted(x) for x in owners.values()]
        self.lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        self.symbols = np.zeros((len(owners), size), np.int64)
        for k, phrase in enumerate(owners):
            self.symbols[k, : len(phrase)] = phrase

    def find(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], set[str]]]:
        """For each text (as words): merged spans of word positions, and the items found."""
        found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
        if not self.items:
            return found
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        words = np.zeros(int(starts[-1]), np.int64)  # a separator follows each text
        for start, text in zip(starts.tolist(), texts):
            words[start : start + len(text)] = [self.number.get(w, 0) for w in text]
        breaks = np.flatnonzero(words == 0)
        before = np.r_[-1, breaks[:-1]]
        long = breaks - before > self.lengths.min()
        if not long.any():
            return found
        edge = np.zeros(len(words) + 1, np.int64)
        edge[before[long] + 1] += 1
        edge[breaks[long] + 1] -= 1
        places = np.flatnonzero(np.cumsum(edge[:-1]))  # the long runs, each with its separator
        index = FMIndex(words[places])
        phrase, low, high = index.search(self.symbols, self.lengths)
        counts = high - low
        rows = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(int(counts.sum()))
        phrase = np.repeat(phrase, counts)
        at = places[index.locate(rows)]
        owner = np.searchsorted(starts, at, side="right") - 1
        for k, p in set(zip(owner.tolist(), phrase.tolist())):
            found[k][1].update(self.items[p])
        hit = np.zeros(len(words) + 1, np.int64)
        np.add.at(hit, at, 1)
        np.subtract.at(hit, at + self.lengths[phrase], 1)
        change = np.diff(np.r_[0, (np.cumsum(hit) > 0).astype(np.int8)])
        for a, b in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist()):
            k = int(np.searchsorted(starts, a, side="right")) - 1
            found[k][0].append((a - int(starts[k]), b - int(starts[k])))
        return found


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    rows = benchmark.filter("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _search(documents: DataFrame, benchmark: DataFrame, size: int, block_bytes: int,
            names: tuple[str, str, str]) -> DataFrame:
    """``documents`` with three more columns: spans of word positions, items and the number of words.

    Each block of the benchmark is one pass, which adds to what earlier ones found.
    """
    spans, items, n_words = names
    found = documents.withColumns({
        spans: F.lit(None).cast("array<struct<a:int,b:int>>"),
        items: F.lit(None).cast("array<string>"),
        n_words: F.lit(None).cast("long"),
    })
    span_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    for block in _blocks(benchmark, block_bytes):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(block, size)

            def finish(rows: pa.RecordBatch, texts: list[list[bytes]]) -> pa.RecordBatch:
                all_spans, all_items = [], []
                for had, had_items, (hits, own) in zip(
                    rows[spans].to_pylist(), rows[items].to_pylist(), phrases.find(texts)
                ):
                    merged = _merge([(x["a"], x["b"]) for x in had or ()] + hits)
                    all_spans.append([{"a": a, "b": b} for a, b in merged])
                    all_items.append(sorted({*(had_items or ()), *own}))
                return pa.RecordBatch.from_arrays(
                    [*rows.columns[:-3], pa.array(all_spans, span_type), pa.array(all_items, pa.list_(pa.string())),
                     pa.array([len(t) for t in texts], pa.int64())],
                    rows.schema.names,
                )

            for rows in batches:
                texts, count, start = [], 0, 0
                for k, text in enumerate(rows["text"]):
                    texts.append(words_of(text.as_py()))
                    count += len(texts[-1])
                    if count >= SHARD_WORDS or k == rows.num_rows - 1:
                        yield finish(rows.slice(start, k + 1 - start), texts)
                        texts, count, start = [], 0, k + 1

        found = found.mapInArrow(search, found.schema)
    return found


def find_passages(documents: DataFrame, benchmark: DataFrame, *, window: int = 10,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where ``benchmark`` (``item_id``, ``text``) occurs in ``documents`` (``doc_id``, ``text``).

    A document word is hit when it lies in an occurrence of ``window`` consecutive
    words of an item, or of a whole item that is shorter. Returns ``doc_id``,
    ``n_words``, ``n_hit``, ``items`` (ids as sorted strings) and ``spans`` (``a``, the first
    word, and ``b``, the word after the last). Null texts have no words, and items
    without words never occur; an item without an id is named "". Repeated rows each
    get a result; repeated items count once. Other columns are ignored.
    """
    found = _search(documents.select("doc_id", "text"), benchmark, window,
                    block_bytes, ("spans", "items", "n_words"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at : places[a][0]])
        at = places[b - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(documents: DataFrame, benchmark: DataFrame, *, window: int = 10,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with every occurrence found by ``find_passages`` cut out of ``text``.

    All rows and columns stay, whatever their names; only texts with a hit change.
    """
    free = tuple(f"found_{k}" + "_" * max(map(len, documents.columns)) for k in range(3))
    spans = free[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows["text"].to_pylist()
            for k, found in enumerate(rows[spans].to_pylist()):
                if found:
                    texts[k] = cut_spans(texts[k], [(x["a"], x["b"]) for x in found])
            columns = [pa.array(texts, c.type) if n == "text" else c for n, c in zip(rows.schema.names, rows.columns)]
            yield pa.RecordBatch.from_arrays(columns[:-1], rows.schema.names[:-1])

    found = _search(documents, benchmark, window, block_bytes, free).drop(*free[1:])
    return found.mapInArrow(cut, documents.schema)
