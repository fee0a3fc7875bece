"""Near-duplicate groups by SimHash, with candidates that meet in the middle.

Two fingerprints within ``max_bits`` of each other share a variant when both
flip up to half of those bits. For an odd distance one differing bit is left
over; it lies in one of three blocks of the fingerprint, so each block is masked
out in turn and the flips cover the rest. Only fingerprints that share a variant
are compared, and every collision is verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.llm.links import components
from tunedata.llm.staging import Stage

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs between ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def variant_masks(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """What to keep of a fingerprint and what to flip in it, for each of its variants."""
    kept = [range(BITS)]
    if max_bits % 2:
        edges = [0, 21, 42, BITS]
        kept = [[b for b in range(BITS) if not lo <= b < hi] for lo, hi in zip(edges, edges[1:])]
    keep, flip = [], []
    for bits in kept:
        for count in range(max_bits // 2 + 1):
            for flipped in combinations(bits, count):
                keep.append(sum(1 << b for b in bits))
                flip.append(sum(1 << b for b in flipped))
    return np.array(keep, np.uint64), np.array(flip, np.uint64)


def near_pairs(fingerprints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly those of ``fingerprints`` that near ones connect, one per member at most."""
    links, rest = [], fingerprints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found = rest[near]
                links.append((np.full(len(found), one), found))
                reached.extend(found)
                rest = rest[~near]
    return links


def _fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [fingerprint(t.as_py(), shingle) for t in rows["text"]]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints within ``max_bits``."""
    keep, flip = variant_masks(max_bits)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, 2000):
                own = rows["fingerprint"].slice(at, 2000).to_numpy().view(np.uint64)
                made = (own[:, None] & keep) ^ flip
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made.ravel().view(np.int64)),
                     pa.array(np.repeat(own, len(keep)).view(np.int64))], ["variant", "fingerprint"]
                )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(variant: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
            sizes = np.diff(np.r_[starts, len(variant)])
            two = starts[sizes == 2]
            a, b = own[two], own[two + 1]
            near = np.bitwise_count(a ^ b) <= max_bits
            found = [(a[near], b[near])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found += near_pairs(own[start : start + size], max_bits)
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            # The same two fingerprints often meet at many variants of one task.
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(pairs[:, k])) for k in (0, 1)], ["a", "b"]
            )

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for rows in batches:
            variant, own = (rows[c].to_numpy() for c in ("variant", "fingerprint"))
            last = int(np.searchsorted(variant, variant[-1])) if len(variant) else 0
            if last:  # everything before the last variant is complete
                held.append((variant[:last], own[:last].view(np.uint64)))
                yield links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((variant[last:], own[last:].view(np.uint64)))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return (
        fingerprints.select("fingerprint").mapInArrow(variants, "variant long, fingerprint long")
        .repartition("variant").sortWithinPartitions("variant")
        .mapInArrow(verify, "a long, b long")
        .distinct()
    )


def near_duplicates(documents: DataFrame, *, shingle: int = 3, max_bits: int = 3,
                    folder: str | None = None) -> DataFrame:
    """``fingerprint`` and ``component_id`` for every document (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc id reachable over links. Copies are
    merged before any comparison, so a text held by many documents counts once.
    A null text has no words, and all texts without words form one group. Rows with
    equal ids count as one document for linking; a row without an id gets the group
    of its copies that have one, else null. Other columns are ignored.
    """
    stage = Stage(documents.sparkSession, "simhash", folder)
    marked = stage(_fingerprints(documents, shingle), "fingerprints")
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    links = stage(_links(distinct, max_bits), "fingerprint-links")
    named = links
    for end in ("a", "b"):
        named = named.join(
            distinct.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")), end
        )
    groups = components(named.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), stage)
    placed = stage(
        distinct.join(groups, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "groups",
    )
    return marked.join(placed, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The document that names each group of ``near_duplicates``, with all its columns.

    Repeated rows of it collapse to one. Documents without an id can't be matched
    and stay.
    """
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    found = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return found.unionByName(documents.filter(F.col("doc_id").isNull())).select(documents.columns)
