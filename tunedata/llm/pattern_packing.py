"""Packing tokenised documents into few sequences, by patterns fitted to the histogram of lengths.

A pattern is a set of two or three lengths that together fill a sequence exactly.
Patterns for every length are listed once, and non-negative least squares finds how
often each must repeat for the patterns to use up the histogram. Rounded counts
leave some pieces over; those go, longest first, where they fit most tightly. The
work depends on the number of different lengths, at most ``max_tokens``, and never
on the size of the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tunedata.llm.packing import slots
from tunedata.llm.staging import Stage, number_rows
from tunedata.llm.token_ids import LoneWordEncoder, id_lists

#: For each longest length, how many second lengths are tried with it.
SECOND_LENGTHS = 8
#: Patterns repeat less often than fitted, so that pieces of every length are left to fill gaps. Which share
#: of the fit is best depends on the lengths, so each of these is tried.
FITTED = (0.95, 0.9, 0.8, 0.7)
ROUNDS = 400
#: A short piece left over finds room anywhere, so missing it matters less.
LONG_WEIGHT = 10.0


def patterns_of(lengths: np.ndarray, max_tokens: int) -> np.ndarray:
    """Patterns of two or three of ``lengths`` (ascending), as rows of places in it; -1 for none.

    Each length is joined with a spread of shorter ones, and with the one that best
    fills what is then left.
    """
    def best(room: np.ndarray) -> np.ndarray:
        """The place of the longest length within ``room``, or -1."""
        return np.searchsorted(lengths, room, "right") - 1

    first = np.arange(len(lengths))
    most = np.minimum(best(max_tokens - lengths), first)
    seconds = [most, *(np.where(most >= 0, most * k // SECOND_LENGTHS, -1) for k in range(SECOND_LENGTHS))]
    found = []
    for second in seconds:
        left = max_tokens - lengths - np.where(second >= 0, lengths[second], 0)
        third = np.where(second >= 0, np.minimum(best(left), second), -1)
        left -= np.where(third >= 0, lengths[third], 0)
        found.append(np.stack([first, second, third], 1)[(second >= 0) & (left == 0)])
    return np.unique(np.concatenate(found), axis=0)


def fit_counts(patterns: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each pattern repeats in the non-negative least-squares fit to ``counts``.

    The multiplicative update keeps every repeat count positive and never makes the fit worse.
    """
    weight = 1 + LONG_WEIGHT * lengths / lengths.max()
    used = patterns >= 0

    def spread(per_length: np.ndarray) -> np.ndarray:
        return np.where(used, (weight * per_length)[patterns], 0).sum(1)

    wanted = spread(counts)
    repeats = np.full(len(patterns), counts.sum() / (3 * len(patterns)))
    flat, copies = patterns[used], used.sum(1)
    for _ in range(ROUNDS):
        have = np.bincount(flat, np.repeat(repeats, copies), len(lengths))
        repeats *= wanted / np.maximum(spread(have), 1e-12)
    return repeats


class _OpenPacks:
    """Packs as (number of packs, lengths) by the room they have left."""

    def __init__(self) -> None:
        self.by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        self.rooms: list[int] = []

    def add(self, room: int, packs: int, lengths: tuple[int, ...]) -> None:
        if packs:
            if room not in self.by_room:
                self.by_room[room] = []
                insort(self.rooms, room)
            self.by_room[room].append((packs, lengths))

    def take(self, length: int) -> tuple[int, int, tuple[int, ...]] | None:
        """Remove and return the packs with the least room for a piece of ``length``."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        packs, lengths = self.by_room[room].pop()
        if not self.by_room[room]:
            del self.by_room[room], self.rooms[at]
        return room, packs, lengths

    def all(self) -> list[tuple[int, tuple[int, ...]]]:
        return [pack for packs in self.by_room.values() for pack in packs]


def _packs(patterns: np.ndarray, repeats: np.ndarray, lengths: np.ndarray, left: np.ndarray, max_tokens: int) -> _OpenPacks:
    """Packs for ``left`` pieces of each length: the repeated patterns, then the rest where it fits most tightly."""
    opened, left = _OpenPacks(), left.copy()
    for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        need = Counter(p for p in patterns[k].tolist() if p >= 0)
        packs = min(int(repeats[k]), *(int(left[p]) // n for p, n in need.items()))
        for p, n in need.items():
            left[p] -= packs * n
        opened.add(0, packs, tuple(int(lengths[p]) for p in need.elements()))
    for length, pieces in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        while pieces:
            room, packs, own = opened.take(length) or (max_tokens, pieces, ())
            each = min(room // length, pieces)
            filled = min(packs, pieces // each)
            # New packs are opened for this length only; those taken from others stay open.
            opened.add(room, packs - filled if own else 0, own)
            opened.add(room - each * length, filled, (*own, *(length,) * each))
            pieces -= filled * each
    return opened


def fit_packs(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs as (number of packs, piece lengths) that give every piece of ``{length: pieces}`` a place."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    pieces = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    patterns = patterns_of(lengths, max_tokens)
    repeats = fit_counts(patterns, lengths, pieces.astype(float)) if len(patterns) else np.zeros(0)
    tried = [_packs(patterns, (share * repeats).astype(np.int64), lengths, pieces, max_tokens).all() for share in FITTED]
    return min(tried, key=lambda packs: sum(count for count, _ in packs))


def _cut(documents: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int, keep_ids: bool) -> DataFrame:
    """Pieces of every document, numbered within their task and length."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
              + ", ids array<int>" * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, ranks = LoneWordEncoder(tokenizer_json), TaskContext.get().partitionId(), Counter()
        end, size = end_id.to_bytes(4, "little"), 4 * max_tokens
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                for k in range(0, len(ids), size):
                    piece = ids[k : k + size]
                    length = len(piece) // 4
                    rows.append((doc_id, k // size, k // 4, length, zlib.crc32(piece), task, ranks[length]))
                    if keep_ids:
                        pieces.append(piece)
                    ranks[length] += 1
            types = [batch.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)]
            yield pa.RecordBatch.from_arrays(columns + [id_lists(pieces)] * keep_ids, names + ["ids"] * keep_ids)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _place(ranked: DataFrame, table: np.ndarray) -> DataFrame:
    """Sequence and offset of every piece, by its ``length`` and ``rank``, from the rows of ``slots``.

    ``table`` has a few rows per different length, whatever the size of the corpus.
    """
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    starts = np.searchsorted(table[:, 0], np.arange(table[-1, 0] + 2)) if len(table) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            order = np.lexsort((rank, length))
            row = np.zeros(len(rank), np.int64)
            edges = np.flatnonzero(np.diff(length[order], prepend=-1)).tolist()
            for low, high in zip(edges, [*edges[1:], len(order)]):
                n, own = length[order[low]], order[low:high]
                row[own] = starts[n] + np.searchsorted(table[starts[n] : starts[n + 1], 1], rank[own], "right") - 1
            _, first, _, copies, sequence, offset = table[row].T
            within = rank - first
            found = {"sequence_id": sequence + within // copies, "offset": offset + within % copies * length}
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(v) for v in found.values())], [*kept, *found]
            )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long")


def pack_by_patterns(documents: DataFrame, tokenizer_json: str, *, end_id: int = 1, max_tokens: int = 4096,
                     keep_ids: bool = False, folder: str | None = None) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into few sequences of at most ``max_tokens`` ids.

    The tokenizer must ignore case and white space. Only documents longer than a
    sequence are cut, into full pieces and a last one. One row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``ids`` when ``keep_ids``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is its end id alone; null and repeated doc ids are
    packed like others; other columns are ignored. An empty table gives no rows.
    """
    stage = Stage(documents.sparkSession, "pattern-packing", folder)
    pieces = stage(_cut(documents, tokenizer_json, end_id, max_tokens, keep_ids), "pieces")
    # At most max_tokens rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = np.array(list(slots(fit_packs(histogram, max_tokens))), np.int64).reshape(-1, 6)
    return _place(number_rows(pieces, "length", "rank"), table).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "sequence_id", "offset"
    )
