"""Collapsing repeated deliveries and keeping the latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.sources.tables import keep_latest

__all__ = ["distinct_prompts", "count_deliveries", "keep_latest", "latest_with_count"]


def distinct_prompts(prompts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per prompt_id from an at-least-once prompt log.

    Repeated deliveries are identical rows, so grouping by the prompt and the
    selected columns is exact. The grouping runs as a hash aggregate with a
    map-side combine, and pruning to ``cols`` first keeps the shuffle narrow.
    """
    keep = ["prompt_id", *[c for c in (cols or []) if c != "prompt_id"]]
    return prompts.select(*keep).distinct()


def count_deliveries(prompts: DataFrame) -> DataFrame:
    """Every column of each prompt once, with ``deliveries``: how many rows it had."""
    return prompts.groupBy(*prompts.columns).agg(F.count(F.lit(1)).cast("int").alias("deliveries"))


def latest_with_count(df: DataFrame, keys: list[str], order: list[Column], count_as: str) -> DataFrame:
    """One row per key: the row that sorts last by ``order``, plus the key's row count.

    A single aggregation does both: ``max_by`` over a struct of the row keyed by
    the ordering struct, with partial aggregation before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_w"),
        F.count(F.lit(1)).cast("int").alias(count_as),
    )
    return agg.select(*keys, *[F.col("_w")[c].alias(c) for c in rest], count_as)
