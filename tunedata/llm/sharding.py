"""Stable sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone: no ring
table is stored, and adding a shard moves only the rows that the new one takes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage, number_rows


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    keys = keys.astype(np.uint64)
    shard, candidate = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):  # each step jumps to the next shard count at which the key would move
        shard[going] = candidate[going]
        keys[going] = keys[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[going] >> np.uint64(33)).astype(np.float64) + 1
        candidate[going] = ((shard[going] + 1) * (2.0**31 / draw)).astype(np.int64)
        going = going[candidate[going] < shards]
    return shard


def assign_shards(documents: DataFrame, shards: int = 24, *, folder: str | None = None) -> DataFrame:
    """Shard every document (``doc_id``, ``text``) by its id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0 in the shard) and ``grown_shard`` (the shard
    with one more of them). A null text counts as empty. Rows with equal ids share
    a shard; rows without an id are spread by their text. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text)).alias("key"),
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), Counter()
        for rows in batches:
            keys = rows["key"].to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump_hash(keys, shards)
            rank = np.empty(len(shard), np.int64)
            for s in np.unique(shard).tolist():
                own = np.flatnonzero(shard == s)
                rank[own] = ranks[s] + np.arange(len(own))
                ranks[s] += len(own)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["size"], rows["text_crc32"], pa.array(shard, pa.int32()),
                 pa.array(jump_hash(keys, shards + 1), pa.int32()),
                 pa.array(np.full(len(shard), task), pa.int32()), pa.array(rank)],
                ["doc_id", "size", "text_crc32", "shard", "grown_shard", "task", "task_rank"],
            )

    assigned = keyed.mapInArrow(assign, f"doc_id {id_type}, size long, text_crc32 long, shard int, "
                                        "grown_shard int, task int, task_rank long")
    stage = Stage(documents.sparkSession, "sharding", folder)
    return number_rows(stage(assigned, "assigned"), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
