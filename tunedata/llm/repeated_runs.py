"""Stretches of a text that repeat with a fixed period, found by block convolution.

Texts are sequences of words. A run is a stretch of words that repeats its first
``period`` words at least three times over and can't be made longer. Runs are sought
scale by scale: for periods from B to 2B, the text is cut into blocks of B words. Any
such run holds a whole block that occurs again one period later. The squared
differences between a block and every place of the window behind it are summed by
one convolution, in exact whole-number arithmetic (a number-theoretic transform);
places with sum zero give the periods to try, and each is extended both ways as far
as the words keep repeating.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A prime that is 1 more than a multiple of 2**27, with a generator of its residues.
PRIME, GENERATOR = 2013265921, 31
LEAST_LENGTH, LEAST_REPEATS = 24, 3
#: Blocks of the smallest scale, which takes all shorter periods too.
LEAST_BLOCK = LEAST_LENGTH // LEAST_REPEATS
#: Whole texts are handled together up to so many words, and blocks up to so many transformed numbers.
WORDS_AT_ONCE, NUMBERS_AT_ONCE = 200_000, 2**20


def _mod(x: np.ndarray) -> np.ndarray:
    return x % np.uint64(PRIME)


@lru_cache(maxsize=64)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ..., ``count - 1``."""
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate([found, _mod(found * np.uint64(pow(base, len(found), PRIME)))])
    return found[:count]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row; the row length is a power of two."""
    size = rows.shape[1]
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    # Each step halves the distance between the numbers that are combined; the order comes out right.
    values, groups = rows.reshape(len(rows), size, 1), 1
    while groups < size:
        half = values.shape[1] // 2
        even, odd = values[:, :half], values[:, half:]
        turn = _powers(pow(root, half, PRIME), groups)
        odd = _mod(odd * turn)
        values = np.concatenate([even + odd, even + np.uint64(PRIME) - odd], axis=2)
        values = _mod(values)
        groups *= 2
    values = values.reshape(len(rows), size)
    return _mod(values * np.uint64(pow(size, -1, PRIME))) if inverse else values


def block_matches(codes: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of (start, distance): the block at ``start`` occurs again ``distance`` later.

    Distances from ``nearest`` to ``2 * block - 1`` are tried. ``codes`` must go on for three
    blocks behind the last start. A sum of squares that is a multiple of the prime gives a
    false pair; the extension finds nothing there.
    """
    distances = 2 * block - nearest
    size = 1 << (distances + block - 2).bit_length()
    found = [], []
    for at in range(0, len(starts), max(NUMBERS_AT_ONCE // size, 1)):
        own = starts[at : at + max(NUMBERS_AT_ONCE // size, 1)]
        blocks = codes[own[:, None] + np.arange(block)]
        windows = codes[own[:, None] + np.arange(nearest, nearest + distances + block - 1)]
        padded = np.zeros((2, len(own), size), np.uint64)
        padded[0, :, :block] = blocks[:, ::-1]
        padded[1, :, : windows.shape[1]] = windows
        product = transform(_mod(transform(padded[0]) * transform(padded[1])), inverse=True)
        cross = product[:, block - 1 : block - 1 + distances]
        squares = np.cumsum(np.pad(_mod(windows * windows), ((0, 0), (1, 0))), axis=1)
        sums = squares[:, block:] - squares[:, :-block] + _mod(blocks * blocks).sum(1)[:, None]
        row, distance = np.nonzero(_mod(sums) == _mod(cross * np.uint64(2)))
        found[0].append(own[row])
        found[1].append(distance + nearest)
    return np.concatenate(found[0]), np.concatenate(found[1])


class _Repeats:
    """How far a text agrees with itself some words later, by checksums of its prefixes."""

    def __init__(self, codes: np.ndarray):
        # Words go through a fixed scramble first, so that texts with equal sums but other words are rare.
        scrambled = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        self.codes, self.powers = codes, _powers(GENERATOR, len(codes) + 1)
        self.sums = _mod(np.cumsum(np.concatenate([[np.uint64(0)], _mod(scrambled * self.powers[:-1])]), dtype=np.uint64))

    def same(self, a: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` occur again ``distance`` later."""
        prime, b = np.uint64(PRIME), a + distance
        here = _mod(self.sums[a + length] + prime - self.sums[a])
        there = _mod(self.sums[b + length] + prime - self.sums[b])
        return _mod(here * self.powers[distance]) == there

    def reach(self, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
        """For how many words from ``at`` on (``step`` 1) or before it (-1) the text agrees with itself."""
        most = np.maximum(len(self.codes) - distance - at if step > 0 else at, 0)
        length = np.zeros_like(at)
        jump = 1 << int(most.max(initial=0)).bit_length()
        while jump:
            longer = length + jump
            fits = np.flatnonzero(longer <= most)
            start = at[fits] + length[fits] if step > 0 else at[fits] - longer[fits]
            good = fits[self.same(start, distance[fits], np.full(len(fits), jump))]
            length[good] = longer[good]
            jump //= 2
        return length


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers, as rows of (start, length, period) by start, then period.

    A number that occurs once is in no run, so unique numbers between texts keep them apart.
    """
    count = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.full(count, count)  # words until the same one comes again
    same = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    known = np.zeros(count, np.int64)  # where the longest run that starts here ends
    padded, repeats, runs = None, None, []
    block, nearest = LEAST_BLOCK, 1
    while LEAST_REPEATS * nearest <= count:
        whole = count // block
        # A block that holds a word without a near successor can't occur again in its window.
        starts = np.flatnonzero(again[: whole * block].reshape(whole, block).max(1) < 2 * block) * block
        # Within a run of a smaller period, a block occurs again only at multiples of that period.
        starts = starts[np.maximum.accumulate(known)[starts] < starts + 3 * block]
        if len(starts):
            if padded is None:
                padded = codes.astype(np.uint64) + np.uint64(1)
                repeats = _Repeats(padded)
            at, distance = block_matches(np.pad(padded, (0, 3 * block)), starts, block, nearest)
            inside = at + distance < count
            at, distance = at[inside], distance[inside]
            before, after = repeats.reach(at, distance, -1), repeats.reach(at, distance, 1)
            found = np.stack([at - before, before + after + distance, distance], 1)
            long = found[:, 1] >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * distance)
            runs.append(np.unique(found[long], axis=0))
            np.maximum.at(known, runs[-1][:, 0], runs[-1][:, :2].sum(1))
        block, nearest = 2 * block, 2 * block
    found = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # Of equal stretches only that with the smallest period is a run: the others have multiples of it.
    found = found[np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(1)][: len(found)]]
    keeps = [np.array_equal(codes[s : s + n - p], codes[s + p : s + n]) for s, n, p in found.tolist()]
    found = found[np.array(keeps, bool)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(words: list[bytes], runs: list[list[int]]) -> list[bytes]:
    """``words`` without those that some run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]


def _texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of a batch's texts, a bounded number at a time, with the row of the first."""
    first, texts, total = 0, [], 0
    for k, text in enumerate(batch["text"]):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        texts.append(words)
        total += len(words)
        if total >= WORDS_AT_ONCE:
            yield first, texts
            first, texts, total = k + 1, [], 0
    yield first, texts


def runs_of_texts(texts: list[list[bytes]]) -> list[list[list[int]]]:
    """The runs of every text, as ``[start, length, period]``."""
    number: dict[bytes, int] = {}
    codes, starts = [], [0]
    for k, words in enumerate(texts):
        codes += [number.setdefault(w, len(number)) for w in words]
        codes.append(-1 - k)  # occurs nowhere else
        starts.append(len(codes))
    values = np.array(codes, np.int64)
    found = find_runs(np.where(values < 0, len(number) - values, values))
    own = np.searchsorted(starts, found[:, 0], "right") - 1
    runs: list[list[list[int]]] = [[] for _ in texts]
    for k, (start, length, period) in zip(own.tolist(), found.tolist()):
        runs[k].append([start - starts[k], length, period])
    return runs


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text (``doc_id``, ``text``), and the text without the repeats.

    Words are separated by ASCII white space and numbered from 0. Returns ``doc_id``,
    ``runs`` (structs of ``start``, ``length`` and ``period``, in words, by start and
    period) and ``collapsed``: the words outside the repeats, joined by single spaces. A
    null or empty text has no runs and collapses to an empty one; repeated rows and
    null ids each get a result; other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _texts_of(batch):
                runs = runs_of_texts(texts)
                kept = [b" ".join(collapsed(w, r) if r else w) for w, r in zip(texts, runs)]
                rows = [[dict(zip(("start", "length", "period"), x)) for x in r] for r in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(rows, pa.list_(run)),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
