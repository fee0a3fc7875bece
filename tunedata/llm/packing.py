"""Packing tokenised documents into training sequences by the histogram of piece lengths.

Documents are cut into pieces of at most ``max_tokens``. Which pieces share a
sequence is decided on the histogram of their lengths alone: lengths are placed
from the longest to the shortest, each into the shortest packs that still have
room, and whole groups of equal packs are updated at once. The histogram has at
most ``max_tokens`` entries however large the corpus is. A join on length and
rank then hands every piece its place.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage, number_rows
from tunedata.llm.token_ids import TextEncoder, id_lists

DOCUMENTS_AT_ONCE = 1000
SLOTS = "length long, from_rank long, to_rank long, copies long, first_sequence long, first_offset long"


def plan_packs(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (number of packs, piece lengths) for ``{length: pieces}``.

    Every piece gets a place. Patterns are at most a small multiple of
    ``max_tokens``, whatever the counts.
    """
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        for room in range(max_tokens, length - 1, -1):  # most room: the shortest packs
            open_packs = by_room.get(room)
            while left and open_packs:
                packs, lengths = open_packs.pop()
                used = min(left, packs)
                if used < packs:
                    open_packs.append((packs - used, lengths))
                placed.append((room - length, (used, (*lengths, length))))
                left -= used
            if not left:
                break
        # What found no open pack fills new ones, as many pieces to a pack as fit.
        each = max_tokens // length
        for pieces, packs in ((each, left // each), (left % each, 1)):
            if pieces and packs:
                placed.append((max_tokens - pieces * length, (packs, (length,) * pieces)))
        for room, pattern in placed:
            by_room[room].append(pattern)
    return [pattern for patterns in by_room.values() for pattern in patterns]


def slots(patterns: Iterable[tuple[int, tuple[int, ...]]]) -> Iterator[tuple[int, ...]]:
    """Where the pieces of each length go: ranges of ranks, with their first sequence and offset."""
    next_rank: Counter[int] = Counter()
    sequence = 0
    for packs, lengths in patterns:
        offset = 0
        for length, copies in sorted(Counter(lengths).items(), reverse=True):
            first = next_rank[length]
            next_rank[length] += packs * copies
            yield length, first, next_rank[length], copies, sequence, offset
            offset += length * copies
        sequence += packs


def _cut(documents: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int, keep_ids: bool) -> DataFrame:
    """Pieces of every document, numbered within their task and length."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "task int, task_rank long" + ", ids array<int>" * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, ranks = TextEncoder.shared(tokenizer_json), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        # Few documents at a time: their ids take several times the room of their texts.
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            rows: list[list] = [[] for _ in range(7)]
            pieces = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * max_tokens):
                    piece = ids[at : at + 4 * max_tokens]
                    length = len(piece) // 4
                    row = [doc_id, at // 4, length, zlib.crc32(piece), len(ids) // 4, task, ranks[length]]
                    if keep_ids:
                        pieces.append(piece)
                    ranks[length] += 1
                    for column, value in zip(rows, row):
                        column.append(value)
            types = [batch.schema.field("doc_id").type, *[pa.int64()] * 4, pa.int32(), pa.int64()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"]
            columns = [pa.array(c, t) for c, t in zip(rows, types)]
            yield pa.RecordBatch.from_arrays(columns + [id_lists(pieces)] * keep_ids, names + ["ids"] * keep_ids)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer_json: str, *, end_id: int = 0, max_tokens: int = 1024,
                   keep_ids: bool = False, folder: str | None = None) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``max_tokens`` ids.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` when ``keep_ids``. A null or empty text
    is its end id alone; null and repeated doc ids are packed like others; other
    columns are ignored. An empty table gives no rows.
    """
    spark = documents.sparkSession
    stage = Stage(spark, "packing", folder)
    pieces = stage(_cut(documents, tokenizer_json, end_id, max_tokens, keep_ids), "pieces")
    # At most max_tokens rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = spark.createDataFrame(list(slots(plan_packs(histogram, max_tokens))), SLOTS)
    ranked = number_rows(pieces, "length", "rank")
    in_slot = F.col("rank") - F.col("from_rank")
    # The slots depend on the histogram's at most max_tokens lengths, not on the corpus.
    return (
        ranked.join(F.broadcast(table), "length")
        .filter((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + F.floor(in_slot / F.col("copies"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + in_slot % F.col("copies") * F.col("length")).cast("long").alias("offset"),
            *(["ids"] if keep_ids else []),
        )
    )
