"""Earlier questions and answers of a chat session, as far as the model's context holds them.

Every answered turn gets a position: the bytes of all turns of its session before it. The
turns that fit before a new question then lie in one stretch of positions no longer than the
context, so they are found by joining on stretches, and no task has to hold a long session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunedata.functions.text import utf8_length


def answered_turns(prompts: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per prompt with a successful reply sent back after it was received.

    Of several such replies the one with the highest ``attempt`` counts, then the larger
    ``reply_id``. ``bytes`` is the UTF-8 length of question and answer; no text is moved.
    """
    asked = prompts.select("prompt_id", "session_id", "received_at", utf8_length("text").alias("asked_bytes"))
    answers = replies.filter("status_code = 200 AND body IS NOT NULL").select(
        "prompt_id", "reply_id", "attempt", "replied_at", utf8_length("body").alias("answer_bytes")
    )
    turn = F.struct("session_id", "reply_id", "replied_at", (F.col("asked_bytes") + F.col("answer_bytes")).alias("bytes"))
    return asked.join(answers, "prompt_id").filter("replied_at >= received_at").groupBy("prompt_id").agg(
        F.max_by(turn, F.struct("attempt", "reply_id")).alias("turn")
    ).select("prompt_id", "turn.*")


def place_turns(prompts: DataFrame, turns: DataFrame, unit: str = "hour") -> DataFrame:
    """Prompts (``reply_id`` null) and turns with ``position``: the bytes of their session's turns before them.

    A turn counts as before a prompt when its answer came back before the prompt was received.
    Sums are carried from one ``unit`` of time to the next, so a task sees one unit of a session.
    """
    events = turns.select("session_id", "prompt_id", "reply_id", F.col("replied_at").alias("at"), "bytes").unionByName(
        prompts.selectExpr("session_id", "prompt_id", "CAST(NULL AS BIGINT) reply_id", "received_at AS at", "0 AS bytes")
    ).withColumn("slice", F.date_trunc(unit, "at"))
    before = Window.partitionBy("session_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy("session_id", "slice").agg(F.sum("bytes").alias("sum")).select(
        "session_id", "slice", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carried")
    )
    # Nulls sort first: a prompt comes before the turns answered at the same moment.
    inside = Window.partitionBy("session_id", "slice").orderBy("at", "reply_id").rowsBetween(Window.unboundedPreceding, -1)
    return events.withColumn("own", F.coalesce(F.sum("bytes").over(inside), F.lit(0))).join(
        slices, ["session_id", "slice"]
    ).select("session_id", "prompt_id", "reply_id", "at", (F.col("carried") + F.col("own")).alias("position"))


def fitting_turns(placed: DataFrame, prompts: DataFrame, room: int) -> DataFrame:
    """``prompt_id, reply_id`` of every turn kept before a prompt.

    Going back from the latest turn, turns are kept while they and the prompt's own text take
    at most ``room`` bytes.
    """
    stretch = F.floor(F.col("position") / room)
    turns = placed.filter("reply_id IS NOT NULL").select(
        "session_id", "reply_id", F.col("at").alias("answered"), F.col("position").alias("start"), stretch.alias("stretch")
    )
    asked = placed.filter("reply_id IS NULL").select("session_id", "prompt_id", "at", "position").join(
        prompts.select("prompt_id", utf8_length("text").alias("bytes")).filter(F.col("bytes") <= room), "prompt_id"
    ).withColumn("first", F.greatest(F.col("position") + F.col("bytes") - room, F.lit(0)))
    asked = asked.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("first") / room), stretch)))
    return asked.join(turns, ["session_id", "stretch"]).filter("start >= first AND answered < at").select(
        "prompt_id", "reply_id"
    )
