"""Positional caps, exact seeded splits and seeded per-group samples.

The split ranks rows by a seeded 64-bit hash of their key and takes the
``k`` smallest as the test side. Finding the k-th smallest hash is a radix
select: count rows per 16-bit hash prefix (an aggregate of at most 65,536
rows), pick the prefix where the running count crosses ``k``, and repeat
inside it. No step sorts or windows the whole table, and the final split is a
plain projection against one threshold, so it needs no shuffle at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate groups at most this large are ranked directly.
_DIRECT_RANK_ROWS = 100_000
# Bits of the hash examined per radix level.
_RADIX_BITS = 16


def cap_rows(df: DataFrame, n: int | None = 1000, order: str = "row_id") -> DataFrame:
    """The first ``min(count, n)`` rows by ``order``; ``n=None`` keeps every row.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its own
    first ``n`` and only those reach the final task.
    """
    if n is None:
        return df
    return df.orderBy(F.col(order).asc()).limit(n)


def seeded_hash(key: Column | str, seed: int) -> Column:
    """A 64-bit hash of ``key`` that depends on ``seed`` and on nothing else."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed).cast("int"), k)


def test_count(n: int, test_size: float) -> int:
    """Size of the test side: ``ceil(test_size * n)`` in double precision."""
    return int(math.ceil(float(test_size) * n))


def kth_smallest(df: DataFrame, h: str, key: str, k: int) -> tuple[int, int] | None:
    """The ``k``-th smallest ``(h, key)`` pair (1-based), or None when ``k < 1``.

    ``(h, key)`` must be unique. Each radix level is one scan plus a bounded
    aggregate collected to the driver; typically one level and a final ranking
    of a small candidate group suffice.
    """
    if k < 1:
        return None
    hc = F.col(h)
    cond = F.lit(True)
    remaining = k
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        prefix = F.shiftright(hc, shift)
        counts = (
            df.filter(cond).groupBy(prefix.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        counts.sort(key=lambda r: r["b"])
        before = 0
        chosen = None
        for r in counts:
            if before + r["c"] >= remaining:
                chosen = r
                break
            before += r["c"]
        if chosen is None:
            raise ValueError(f"k={k} exceeds the number of rows")
        remaining -= before
        cond = cond & (prefix == F.lit(chosen["b"]))
        if chosen["c"] <= _DIRECT_RANK_ROWS:
            break
    best = (
        df.filter(cond)
        .select(h, key)
        .orderBy(hc.asc(), F.col(key).asc())
        .limit(remaining)
        .agg(F.max(F.struct(hc, F.col(key))).alias("m"))
        .collect()[0]["m"]
    )
    return int(best[0]), int(best[1])


def exact_split(
    df: DataFrame,
    test_size: float = 0.1,
    seed: int = 42,
    key: str = "row_id",
    split_col: str = "split",
) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` rows ``'test'``, the rest ``'train'``.

    Membership depends only on ``seed`` and the unique ``key``: the same rows
    land on the same side for any partitioning or row order.
    """
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    n = df.count()
    k = test_count(n, test_size)
    if k <= 0:
        return df.withColumn(split_col, F.lit("train"))
    if k >= n:
        return df.withColumn(split_col, F.lit("test"))
    th_h, th_k = kth_smallest(hashed.select("_h", key), "_h", key, k)
    h = F.col("_h")
    in_test = (h < F.lit(th_h)) | ((h == F.lit(th_h)) & (F.col(key) <= F.lit(th_k)))
    return hashed.withColumn(
        split_col, F.when(in_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h")


def seeded_sample_per_group(
    df: DataFrame, group: str, k: int, seed: int, key: str
) -> DataFrame:
    """Exactly ``min(k, group size)`` rows per group, chosen by a seeded hash of ``key``.

    Every row is equally likely to be chosen. The ``row_number() <= k`` filter
    is planned with a partial window group limit: each map task keeps at most
    ``k`` rows per group before the shuffle, so a group holding a large share
    of the rows never travels whole to one task.
    """
    w = Window.partitionBy(group).orderBy(seeded_hash(key, seed).asc(), F.col(key).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def top_per_group(
    df: DataFrame, group: str, k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
