"""Token ids of a corpus in ORC files, ordered by document id.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel. Row indexes and a Bloom filter on ``doc_id`` let a lookup skip every
stripe and row group that can't hold the document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage, offsets_by_task
from tunedata.llm.token_ids import TextEncoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, tokenizer_json: str, folder: str, *, end_id: int = 2) -> None:
    """Encode every document (``doc_id``, ``text``) and write its ids to the new folder ``folder``.

    Files and rows are in ascending ``doc_id`` order, nulls first; rows with equal
    ids stay next to each other. A null or empty text is its end id alone. Each row
    also holds ``part`` (the file's number) and ``part_start`` (ids before it there).
    Texts are put in order before they are encoded, so ids never cross the network.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = TextEncoder.shared(tokenizer_json), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        for rows in batches:
            for at in range(0, rows.num_rows, 1000):
                some = rows.slice(at, 1000)
                ids = [encoder.encode(t.as_py()) + end for t in some["text"]]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array([part] * len(ids), pa.int32()), pa.array(start + ends[:-1]), lists],
                    ["doc_id", "part", "part_start", "ids"],
                )
                start += int(ends[-1])

    (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {id_type}, part int, part_start long, ids array<int>")
        .write.options(**ORC_OPTIONS).orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``write_token_files``; a filter on ``doc_id`` reaches the files' indexes."""
    return spark.read.orc(folder)


def describe_token_files(spark: SparkSession, folder: str, *, stage_folder: str | None = None) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``."""
    stored = read_token_files(spark, folder)
    id_type = stored.schema["doc_id"].dataType.simpleString()

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows["ids"]
            ends = lists.offsets.to_numpy().astype(np.int64)
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["part"], rows["part_start"], pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                ["doc_id", "task", "part_start", "n_tokens", "ids_crc32"],
            )

    found = Stage(spark, "token-files", stage_folder)(
        stored.mapInArrow(
            checksum, f"doc_id {id_type}, task int, part_start long, n_tokens long, ids_crc32 long"
        ),
        "described",
    )
    before = offsets_by_task(found, None, "n_tokens", "before")
    return found.join(before, "task").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
