"""Joins and running totals along a time axis that no task has to see as a whole.

Rows are dealt out by time slice. What carries over from one slice to the next is
worked out on a table with one row per slice, so its size follows the time span
and not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(rows: DataFrame, at: str, events: DataFrame, event_at: str, tie: str, columns: list[str],
                unit: str = "hour") -> DataFrame:
    """``rows`` with ``columns`` of the latest event at or before their time ``at``; null before the first event.

    Of events with equal ``event_at`` the one with the larger ``tie`` counts. ``unit`` is the length of a slice.
    """
    event = F.struct(F.col(event_at).alias("since"), F.col(tie).alias("tie"), F.struct(*columns).alias("found"))
    dealt = events.select(F.date_trunc(unit, event_at).alias("_event_slice"), event.alias("_event"))
    times = rows.select(F.date_trunc(unit, at).alias("_event_slice")).distinct()
    slices = times.join(dealt.groupBy("_event_slice").agg(F.max("_event").alias("_last")), "_event_slice", "full")
    earlier = Window.orderBy("_event_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        "_event_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_event")
    ).filter("_event IS NOT NULL")
    in_slice = Window.partitionBy("_event_slice").orderBy("_event.since", "_event.tie")
    in_force = dealt.unionByName(carried).withColumn("_until", F.lead("_event.since").over(in_slice))
    # One event of a slice is in force at any time of it, so no row is repeated.
    matching = (
        (F.date_trunc(unit, at) == F.col("_event_slice")) & (F.col(at) >= F.col("_event.since"))
        & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    )
    return rows.join(in_force, matching, "left").select(
        *(rows[c] for c in rows.columns), *(F.col(f"_event.found.{c}").alias(c) for c in columns)
    )


def with_previous(rows: DataFrame, group: str, at: str, key: str, name: str, unit: str = "day") -> DataFrame:
    """``rows`` with ``name``: the ``key`` of the row before it in its ``group`` by ``at``, then ``key``; null for the first."""
    cut = rows.withColumn("_slice", F.date_trunc(unit, at))
    last = cut.groupBy(group, "_slice").agg(F.max_by(key, F.struct(at, key)).alias("_last"))
    earlier = last.select(
        group, "_slice", F.lag("_last").over(Window.partitionBy(group).orderBy("_slice")).alias("_earlier")
    )
    inside = Window.partitionBy(group, "_slice").orderBy(at, key)
    return cut.withColumn("_before", F.lag(key).over(inside)).join(earlier, [group, "_slice"]).select(
        *rows.columns, F.coalesce("_before", "_earlier").alias(name)
    )


def peak_by_hour(spans: DataFrame, start: str, end: str, amounts: dict[str, str]) -> DataFrame:
    """For every hour in which some span is open, the greatest sum of each of ``amounts`` over open spans.

    ``amounts`` maps result names to SQL expressions, the first of which must be positive.
    Spans hold their start and not their end; those without a length are never open.
    """
    names = list(amounts)
    own = [F.expr(amount).alias(name) for name, amount in amounts.items()]
    held = spans.filter(F.col(end) > F.col(start)).select(F.col(start).alias("from"), F.col(end).alias("to"), *own)
    changes = held.select(F.col("from").alias("at"), *names).union(
        held.select("to", *(-F.col(n) for n in names))
    ).groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).withColumn("minute", F.date_trunc("minute", "at"))
    # What is open when a minute begins, and when the next change after it comes.
    by_time = Window.orderBy("minute")
    minutes = changes.groupBy("minute").agg(F.min("at").alias("first"), *(F.sum(n).alias(n) for n in names)).select(
        "minute", F.lead("first").over(by_time).alias("next"),
        *(F.sum(n).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{n}_after") for n in names),
        *((F.sum(n).over(by_time.rowsBetween(Window.unboundedPreceding, 0)) - F.col(n)).alias(f"{n}_before") for n in names),
    )
    so_far = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    during = changes.join(minutes, "minute").select(
        F.date_trunc("hour", "minute").alias("hour"),
        *((F.col(f"{n}_before") + F.sum(n).over(so_far)).alias(n) for n in names),
    )
    # Spans that stay open through hours without any change.
    later = F.date_trunc("hour", "minute") + F.expr("INTERVAL 1 HOUR")
    last = F.date_trunc("hour", F.col("next") - F.expr("INTERVAL 1 MICROSECOND"))
    through = minutes.filter(F.col("next").isNotNull() & (later <= last)).select(
        F.explode(F.sequence(later, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"), *(F.col(f"{n}_after").alias(n) for n in names)
    )
    return during.union(through).filter(F.col(names[0]) > 0).groupBy("hour").agg(*(F.max(n).alias(n) for n in names))
