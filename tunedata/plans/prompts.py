"""The prompt log: deduplication, arrival lag, routing and chat requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedata.functions.chat import chat_request_json, conversation_request_json
from tunedata.functions.routing import route_by_input
from tunedata.functions.text import utf8_length
from tunedata.functions.tokens import fits_context
from tunedata.operators.conversations import answered_turns, fitting_turns, place_turns
from tunedata.operators.dedupe import count_deliveries, distinct_prompts
from tunedata.operators.presets import attach_presets, attach_task_routes, small_side
from tunedata.operators.similar_texts import unlike_all, without_case_and_space
from tunedata.sources.tables import read_table, workspace, write_table

LATE_AFTER_MICROS = 3600 * 1_000_000


def _prompts(spark, folder, cols):
    return distinct_prompts(read_table(spark, folder, "chat_prompts"), cols)


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (a top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dedupe_prompt_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the prompt log with one row per prompt and its number of deliveries."""
    out_dir = out_dir or workspace(spark, "dedupe_prompt_log")
    d = count_deliveries(read_table(spark, folder, "chat_prompts"))
    return write_table(d, f"{out_dir}/prompts")


def late_prompt_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of receipt: prompts, those ingested over an hour late, and the largest lag."""
    p = _prompts(spark, folder, ["received_at", "ingested_at"])
    lag = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("ingested_at"))
    g = p.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("prompts"),
        F.count_if(lag > LATE_AFTER_MICROS).alias("late"),
        F.max(lag).alias("_max"),
    )
    return g.select("day", "prompts", "late", F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"))


def approx_sessions_by_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per day: an HyperLogLog++ estimate of active sessions and the exact prompt count."""
    p = _prompts(spark, folder, ["session_id", "received_at"])
    return p.groupBy(F.to_date("received_at").alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("prompts"),
    )


def most_repeated_prompts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` prompt texts sent most often (distinct prompts), with their sessions."""
    log = read_table(spark, folder, "chat_prompts").filter(F.col("text").isNotNull())
    log = log.select("prompt_id", "session_id", "text", F.sha2("text", 256).alias("digest"))
    counts = distinct_prompts(log, ["session_id", "digest"]).groupBy("digest").agg(
        F.count(F.lit(1)).alias("prompts"), F.count_distinct("session_id").alias("sessions")
    )
    # Only texts sent often enough to be among the first k are moved.
    least = counts.select("prompts").orderBy(F.col("prompts").desc()).limit(k).agg(F.min("prompts"))
    g = counts.filter(F.col("prompts") >= least.scalar()).join(log.select("digest", "text"), "digest").distinct()
    r = _ranked(g, [F.col("prompts").desc(), F.col("text").asc()], k)
    return r.select("rank", "text", "prompts", "sessions")


def top_sessions_by_prompts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` sessions with the most distinct prompts and their first and last prompt time."""
    p = _prompts(spark, folder, ["session_id", "received_at"])
    g = p.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("prompts"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    r = _ranked(g, [F.col("prompts").desc(), F.col("session_id").asc()], k)
    return r.select("session_id", "prompts", "first_at", "last_at", "rank")


def _routed(spark: SparkSession, folder: str, cols: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Each prompt once with its ``preset`` by input and ``cols``; only prompts with a text if asked.

    Copies of a prompt are identical, so routing them before they are merged gives
    the same rows, and no text is shuffled.
    """
    p = read_table(spark, folder, "chat_prompts")
    if with_text:
        p = p.filter(F.col("text").isNotNull())
    routed = p.select("prompt_id", *(cols or []), route_by_input("text", "preference").alias("preset"))
    return distinct_prompts(routed, [*(cols or []), "preset"])


def route_prompts_by_input(spark: SparkSession, folder: str) -> DataFrame:
    """A preset per prompt from its valid preference, then keywords, then length."""
    return _routed(spark, folder)


def route_prompts_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """A preset per prompt from its task label, by exact match in the task table."""
    p = _prompts(spark, folder, ["task"]).filter(F.col("task").isNotNull())
    j = attach_task_routes(p, read_table(spark, folder, "task_routes"))
    return j.select("prompt_id", "task", "preset")


def router_task_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of prompts whose task route and input route choose different presets."""
    p = _routed(spark, folder, ["task"], with_text=True).withColumnRenamed("preset", "input_preset")
    routes = read_table(spark, folder, "task_routes").select("task", F.col("preset").alias("task_preset"))
    j = p.join(small_side(routes), "task", "inner")
    # Count disagreeing rows per pair and keep pairs with any: a filter on the
    # aggregate cannot move below it, so the input route is computed once per row.
    differs = F.col("task_preset") != F.col("input_preset")
    g = j.groupBy("task_preset", "input_preset").agg(F.count_if(differs).alias("prompts"))
    return g.filter(F.col("prompts") > 0)


def preset_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prompt counts per routed preset (null preset kept as its own group)."""
    p = _routed(spark, folder, ["received_at"])
    return p.groupBy(F.to_date("received_at").alias("day"), "preset").agg(F.count(F.lit(1)).alias("prompts"))


def invalid_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Preference values that name no preset, with how many prompts and sessions sent them."""
    p = _prompts(spark, folder, ["preference", "session_id"]).filter(F.col("preference").isNotNull())
    names = read_table(spark, folder, "decoding_presets").select(F.col("preset").alias("preference"))
    bad = p.join(small_side(names), "preference", "left_anti")
    return bad.groupBy("preference").agg(
        F.count(F.lit(1)).alias("prompts"), F.count_distinct("session_id").alias("sessions")
    )


def routing_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (routed preset, preset actually used) over successful replies."""
    p = _routed(spark, folder, with_text=True).withColumnRenamed("preset", "routed")
    r = read_table(spark, folder, "chat_replies")
    used = r.filter((F.col("status_code") == 200) & F.col("preset").isNotNull()).select(
        "prompt_id", F.col("preset").alias("used")
    )
    g = p.join(used, "prompt_id", "inner").groupBy("routed", "used").agg(F.count(F.lit(1)).alias("replies"))
    return g.withColumn("matched", F.col("routed") == F.col("used"))


def build_chat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One chat-completion request body per prompt with a single user message."""
    p = _prompts(spark, folder, ["model", "text"]).filter(F.col("text").isNotNull())
    return p.select("prompt_id", chat_request_json("model", "text").alias("request_json"))


def prepare_chat_requests(
    spark: SparkSession, folder: str, out_dir: str | None = None, context: int = 2048
) -> DataFrame:
    """Write one routed request per prompt with its generation budget and a context-fit flag.

    The fit check measures the prompt in UTF-8 bytes, an upper bound on the
    token count of byte-level vocabularies.
    """
    out_dir = out_dir or workspace(spark, "prepare_chat_requests")
    p = _prompts(spark, folder, ["model", "text", "preference"]).filter(F.col("text").isNotNull())
    p = p.withColumn("preset", route_by_input("text", "preference"))
    params = read_table(spark, folder, "decoding_presets").select("preset", "max_new_tokens", "temperature")
    j = attach_presets(p, params)
    out = j.select(
        "prompt_id", "preset", "max_new_tokens", "temperature",
        chat_request_json("model", "text").alias("request_json"),
        fits_context(utf8_length("text"), "max_new_tokens", context).alias("fits_context"),
    )
    return write_table(out, f"{out_dir}/requests")


def build_conversation_requests(
    spark: SparkSession, folder: str, context: int = 2048, answer: int = 512, out_dir: str | None = None
) -> DataFrame:
    """One chat request per prompt with text, carrying its session's latest questions and answers.

    As many turns are kept as fit ``context`` beside the new text and ``answer``, all in UTF-8
    bytes, which no tokenizer of the served model exceeds. Written to ``out_dir/requests``.
    """
    out_dir = out_dir or workspace(spark, "build_conversation_requests")
    prompts = _prompts(spark, folder, ["session_id", "received_at", "model", "text"]).filter("text IS NOT NULL")
    replies = read_table(spark, folder, "chat_replies")
    turns = write_table(answered_turns(prompts, replies), f"{out_dir}/turns")
    placed = write_table(place_turns(prompts, turns), f"{out_dir}/positions")
    contents = turns.select("prompt_id", "reply_id", "replied_at").join(
        prompts.select("prompt_id", "text"), "prompt_id"
    ).join(replies.select("reply_id", "body"), "reply_id").select(
        "reply_id", F.struct("replied_at", "reply_id", "text", "body").alias("turn")
    )
    history = fitting_turns(placed, prompts, context - answer).join(contents, "reply_id").groupBy("prompt_id").agg(
        F.array_sort(F.collect_list("turn")).alias("kept")
    )
    none = F.array().cast(history.schema["kept"].dataType)
    requests = prompts.join(history, "prompt_id", "left").withColumn("kept", F.coalesce("kept", none)).select(
        "prompt_id", F.size("kept").alias("turns"),
        fits_context(utf8_length("text"), F.lit(answer), context).alias("fits_context"),
        conversation_request_json("model", "kept", "text").alias("request_json"),
    )
    return write_table(requests, f"{out_dir}/requests")


def questions_missing_from_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What users ask that resembles no training record, with the number of prompts that ask it.

    Case and white space don't count. Two texts resemble each other when they share at least half
    of the character pairs that either holds.
    """
    out_dir = out_dir or workspace(spark, "questions_missing_from_corpus")
    asked = read_table(spark, folder, "chat_prompts").select("prompt_id", without_case_and_space("text").alias("text"))
    asked = asked.filter(F.length("text") >= 2).distinct().groupBy("text").agg(
        F.min("prompt_id").alias("id"), F.count(F.lit(1)).alias("prompts")
    )
    asked = write_table(asked, f"{out_dir}/questions")
    known = read_table(spark, folder, "instruction_rows").select("row_id", without_case_and_space("instruction").alias("text"))
    known = known.filter(F.length("text") >= 2).groupBy("text").agg(F.min("row_id").alias("id"))
    known = write_table(known, f"{out_dir}/instructions")
    missing = unlike_all(asked.select("id", "text"), known, f"{out_dir}/pairs")
    return missing.join(asked.select("id", "prompts"), "id").select(F.col("text").alias("question"), "prompts")
