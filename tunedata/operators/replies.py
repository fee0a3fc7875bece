"""Request attempts: outcomes and the current result per prompt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.functions.chat import outcome
from tunedata.operators.dedupe import latest_with_count


def final_attempts(replies: DataFrame) -> DataFrame:
    """One row per prompt_id: the attempt with the highest ``attempt``, then latest
    ``sent_at``, then larger ``reply_id``; ``attempts`` counts the prompt's rows."""
    cols = ["prompt_id", "reply_id", "attempt", "sent_at", "status_code", "body", "error"]
    present = [c for c in cols if c in replies.columns]
    latest = latest_with_count(
        replies.select(*present),
        ["prompt_id"],
        [F.col("attempt"), F.col("sent_at"), F.col("reply_id")],
        "attempts",
    )
    return latest.withColumn("outcome", outcome("status_code"))


def successful(replies: DataFrame) -> DataFrame:
    return replies.filter(F.col("status_code") == 200)
