"""Intermediate tables on shared storage, and gapless numbering without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedata.sources.tables import workspace, write_table


class Stage:
    """Writes the intermediate tables of one run side by side and reads them back.

    A written table is a plain file scan for the steps after it: expensive
    columns are computed once, and joins on it can split skewed keys.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.folder = folder or workspace(spark, job)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{self.folder}/{name}", compression="zstd")


def offsets_by_task(rows: DataFrame, key: str | None, amount, name: str) -> DataFrame:
    """For every task (and key), the sum of ``amount`` over the tasks before it.

    ``rows`` carries a ``task`` column. Only one row per task and key is ordered,
    so the running sum never sees the rows themselves.
    """
    keys = [key] if key else []
    totals = rows.groupBy(*keys, "task").agg(F.sum(amount).cast("long").alias("_total"))
    earlier = (
        Window.partitionBy(*keys).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select(
        *keys, "task", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(name)
    )


def number_rows(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, as column ``name``.

    ``rows`` must be a written table with ``task`` and ``task_rank`` (the row's
    number among the rows of its key in that task); both are dropped.
    """
    before = offsets_by_task(rows, key, F.lit(1), "_before")
    return (
        rows.join(before, [key, "task"])
        .withColumn(name, F.col("_before") + F.col("task_rank"))
        .drop("_before", "task", "task_rank")
    )
