"""Request attempts and replies: outcomes, service health, budgets and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedata.functions.chat import outcome
from tunedata.functions.tokens import context_overflow, fits_context
from tunedata.operators.dedupe import distinct_prompts
from tunedata.operators.presets import attach_presets, small_side
from tunedata.operators.replies import final_attempts
from tunedata.operators.adapters import valid_configs
from tunedata.operators.sampling import seeded_sample_per_group
from tunedata.operators.timeline import join_latest, peak_by_hour
from tunedata.sources.tables import KeyedTable, keep_latest, read_table, workspace

PRESET_PARAMS = [
    "max_new_tokens", "temperature", "do_sample", "top_p", "top_k", "repetition_penalty",
    "length_penalty", "no_repeat_ngram_size", "early_stopping", "num_beams",
    "num_beam_groups", "diversity_penalty",
]


def _replies(spark, folder):
    return read_table(spark, folder, "chat_replies")


def _prompts(spark, folder):
    return read_table(spark, folder, "chat_prompts")


def final_attempt_per_prompt(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the attempts into a result table and return the latest attempt per prompt.

    The winner is the highest ``attempt``, then latest ``sent_at``, then larger
    ``reply_id``; ``attempts`` counts the prompt's attempts. The table is keyed by
    attempt, so merging the same rows again changes nothing.
    """
    out_dir = out_dir or workspace(spark, "final_attempt_per_prompt")
    table = KeyedTable(spark, f"{out_dir}/results", ["prompt_id", "reply_id"], ["attempt", "sent_at"])
    table.merge(_replies(spark, folder).select(
        "prompt_id", "reply_id", "attempt", "sent_at", "status_code", "body", "error"
    ))
    return final_attempts(table.current()).select(
        "prompt_id", "reply_id", "attempt", "attempts", "status_code", "outcome", "body", "error"
    )


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How many prompts end in each outcome after how many attempts."""
    r = _replies(spark, folder).select("prompt_id", "reply_id", "attempt", "sent_at", "status_code")
    return final_attempts(r).groupBy("attempts", "outcome").agg(F.count(F.lit(1)).alias("prompts"))


def error_breakdown_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily attempt counts by outcome, with each outcome's share of the day."""
    r = _replies(spark, folder).select(F.to_date("sent_at").alias("day"), outcome("status_code").alias("outcome"))
    g = r.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("attempts"))
    day_total = F.sum("attempts").over(Window.partitionBy("day"))
    return g.withColumn("share", F.col("attempts") / day_total)


def orphan_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Reply attempts whose prompt_id is missing from the prompt log."""
    r = _replies(spark, folder).select("reply_id", "prompt_id", "attempt", "status_code", "sent_at")
    known = _prompts(spark, folder).select("prompt_id")
    return r.join(known, "prompt_id", "left_anti").select("reply_id", "prompt_id", "attempt", "status_code", "sent_at")


def unanswered_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts with no successful reply, with their attempt count (0 when never tried)."""
    p = distinct_prompts(_prompts(spark, folder), ["received_at"])
    per = _replies(spark, folder).groupBy("prompt_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max((F.col("status_code") == 200).cast("int")).alias("_ok")
    )
    j = p.join(per, "prompt_id", "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return j.select("prompt_id", F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("attempts"), "received_at")


def latency_quantiles_by_preset(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 reply latency in milliseconds per preset.

    ``percentile_approx`` merges mergeable sketches on the map side, so a preset
    holding most replies costs no more than any other; ``accuracy`` bounds the
    rank error at ``1/accuracy`` of the group's count.
    """
    r = _replies(spark, folder).filter((F.col("status_code") == 200) & F.col("replied_at").isNotNull())
    lat = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("replied_at")) / F.lit(1000.0)
    g = r.groupBy("preset").agg(
        F.count(F.lit(1)).alias("replies"),
        F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "preset", "replies", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]
    )


def completion_over_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Successful replies that report more completion tokens than their preset allows."""
    r = _replies(spark, folder).filter((F.col("status_code") == 200) & F.col("completion_tokens").isNotNull())
    r = r.select("reply_id", "preset", "completion_tokens")
    budgets = read_table(spark, folder, "decoding_presets").select("preset", "max_new_tokens")
    j = r.join(small_side(budgets), "preset", "inner")
    j = j.filter(F.col("completion_tokens") > F.col("max_new_tokens"))
    return j.select(
        "reply_id", "preset", "completion_tokens", "max_new_tokens",
        (F.col("completion_tokens") - F.col("max_new_tokens")).cast("int").alias("excess"),
    )


def _with_model(spark, folder, replies: DataFrame) -> DataFrame:
    models = distinct_prompts(_prompts(spark, folder), ["model"])
    return replies.join(models, "prompt_id", "inner")


def token_usage_by_day_model(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prompt and completion tokens of successful replies per requested model."""
    r = _replies(spark, folder).filter(F.col("status_code") == 200)
    r = r.select("prompt_id", "sent_at", "prompt_tokens", "completion_tokens")
    j = _with_model(spark, folder, r)
    return j.groupBy(F.to_date("sent_at").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("replies"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
    )


def success_rate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and success share per requested model name."""
    r = _replies(spark, folder).select("prompt_id", "status_code")
    j = _with_model(spark, folder, r)
    g = j.groupBy("model").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status_code") == 200).alias("ok")
    )
    return g.withColumn("rate", F.col("ok") / F.col("attempts"))


def prompt_reply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each prompt joined with its successful reply (highest attempt, then larger reply_id)."""
    ok = _replies(spark, folder).filter(F.col("status_code") == 200)
    ok = ok.select("prompt_id", "attempt", "reply_id", "preset", "body", "replied_at")
    best = keep_latest(ok, ["prompt_id"], [F.col("attempt"), F.col("reply_id")])
    p = distinct_prompts(_prompts(spark, folder), ["text"])
    return p.join(best, "prompt_id", "inner").select("prompt_id", "text", "reply_id", "preset", "body", "replied_at")


def attach_preset_params(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply with the decoding parameters of the preset it was generated with."""
    r = _replies(spark, folder).select("reply_id", "preset")
    j = attach_presets(r, read_table(spark, folder, "decoding_presets"))
    return j.select("reply_id", "preset", *PRESET_PARAMS)


def context_fit_check(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Whether each attempt's prompt plus its preset's budget fits the served context."""
    r = _replies(spark, folder).select("reply_id", "preset", "prompt_tokens")
    budgets = read_table(spark, folder, "decoding_presets").select("preset", "max_new_tokens")
    j = attach_presets(r, budgets)
    return j.select(
        "reply_id", "max_new_tokens",
        fits_context("prompt_tokens", "max_new_tokens", limit).alias("fits"),
        context_overflow("prompt_tokens", "max_new_tokens", limit).alias("overflow"),
    )


def review_sample_by_preset(spark: SparkSession, folder: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded sample of ``min(k, n)`` successful replies per preset for human rating."""
    r = _replies(spark, folder).filter((F.col("status_code") == 200) & F.col("preset").isNotNull())
    return seeded_sample_per_group(r.select("reply_id", "preset"), "preset", k, seed, "reply_id")


def replies_with_config_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """For every request attempt, the adapter config that the service had loaded when it was sent.

    The service loads each valid config when it is written and uses it until the next one.
    """
    configs = valid_configs(read_table(spark, folder, "adapter_configs"))
    return join_latest(
        _replies(spark, folder).select("reply_id", "sent_at"), "sent_at", configs, "written_at", "config_id",
        ["config_id", "run_name", "r", "lora_alpha"],
    ).drop("sent_at")


def peak_load_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The most requests, and the most tokens, that the service held at one moment of each hour."""
    tokens = "CAST(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS BIGINT)"
    return peak_by_hour(
        _replies(spark, folder), "sent_at", "replied_at", {"peak_requests": "1L", "peak_tokens": tokens}
    )
