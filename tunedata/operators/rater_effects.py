"""Scores of rated items with the habits of strict and lenient raters evened out.

A value is taken as mean + item effect + rater effect. The effects make the sum of squared
errors plus the sum of squared effects as small as possible. Given the raters' effects, those of
the items follow directly, which leaves one linear equation per rater. These are solved by
conjugate gradients: every step is two joins over the ratings, whatever the number of raters,
and only a few sums per score reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.sources.tables import write_table


def _per_score(numbers: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))[F.col("score")]


def fit_effects(
    ratings: DataFrame, item: str, rater: str, scores: list[str], out_dir: str,
    tolerance: float = 1e-10, max_steps: int = 200,
) -> tuple[DataFrame, DataFrame]:
    """Item and rater effects as ``score, <item>, mean, effect`` and ``score, <rater>, effect``.

    ``ratings`` holds one row per item and rater; null scores are left out. Steps end when the
    equations' error has shrunk to ``tolerance`` of what it was, and are kept under ``out_dir``.
    """
    long = ratings.unpivot([item, rater], scores, "score", "value").filter("value IS NOT NULL")
    means = long.groupBy("score").agg(F.avg("value").alias("mean"))
    shares = long.groupBy("score", item).agg((1 / (F.count(F.lit(1)) + 1)).alias("share"))
    values = write_table(
        long.join(means, "score").join(shares, ["score", item]).withColumn("value", F.col("value") - F.col("mean")),
        f"{out_dir}/values",
    )

    def left_over(rows: DataFrame, amount: str) -> DataFrame:
        """Per rater, the sum of ``amount`` beyond what the items' effects take up."""
        taken = rows.groupBy("score", item).agg((F.sum(amount) * F.first("share")).alias("taken"))
        return rows.join(taken, ["score", item]).groupBy("score", rater).agg(
            F.sum(F.col(amount) - F.col("taken")).alias("sum"), (F.count(F.lit(1)) + 1).alias("weight")
        )

    state = left_over(values, "value").selectExpr(
        "score", rater, "weight", "0D AS effect", "sum AS error", "sum / weight AS step"
    )
    start = None
    for k in range(max_steps):
        state = write_table(state, f"{out_dir}/steps/{k}/effects")
        moved = left_over(values.join(state.select("score", rater, "step"), ["score", rater]), "step")
        state = write_table(
            state.join(moved.select("score", rater, "sum"), ["score", rater]).withColumn("image", F.col("sum") + F.col("step")).drop("sum"),
            f"{out_dir}/steps/{k}/images",
        )
        sums = state.groupBy("score").agg(
            F.sum(F.expr("step * image")).alias("curve"), F.sum(F.expr("error * error / weight")).alias("now"),
            F.sum(F.expr("error * image / weight")).alias("mixed"), F.sum(F.expr("image * image / weight")).alias("far"),
        ).collect()
        lengths = {s.score: s.now / s.curve if s.curve > 0 else 0.0 for s in sums}
        after = {s.score: max(s.now - 2 * lengths[s.score] * s.mixed + lengths[s.score] ** 2 * s.far, 0.0) for s in sums}
        start = start or {s.score: s.now for s in sums}
        done = all(after[s] <= tolerance ** 2 * start[s] for s in after)
        if not sums:
            break
        length, turn = _per_score(lengths), _per_score({s.score: after[s.score] / s.now if s.now else 0.0 for s in sums})
        error = F.col("error") - length * F.col("image")
        state = state.select(
            "score", rater, "weight", (F.col("effect") + length * F.col("step")).alias("effect"), error.alias("error"),
            (error / F.col("weight") + turn * F.col("step")).alias("step"),
        )
        if done:
            break
    else:
        raise RuntimeError(f"the rater effects did not settle in {max_steps} steps")
    raters = write_table(state.select("score", rater, "effect"), f"{out_dir}/rater_effects")
    items = values.join(raters, ["score", rater]).groupBy("score", item).agg(
        F.first("mean").alias("mean"), (F.sum(F.col("value") - F.col("effect")) * F.first("share")).alias("effect")
    )
    return items, raters
