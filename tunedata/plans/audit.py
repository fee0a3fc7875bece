"""Truncation audits of generated replies and of training answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.functions import truncation as TR
from tunedata.sources.tables import read_table, workspace, write_table


def _ok_replies(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    r = read_table(spark, folder, "chat_replies")
    return r.filter(F.col("status_code") == 200).select("reply_id", *cols)


def truncation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful reply with the nine rule flags, ``reasons`` and ``is_truncated``."""
    r = _ok_replies(spark, folder, "body")
    return TR.truncation_flags(r, "body").drop("body")


def truncation_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule fires over successful replies with a body: one row per rule."""
    r = _ok_replies(spark, folder, "body").filter(F.col("body").isNotNull())
    flags = TR.truncation_flags(r, "body")
    sums = flags.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(name).alias(name) for name in TR.RULE_NAMES],
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in TR.RULE_NAMES)
    out = sums.selectExpr("_n", f"stack({len(TR.RULE_NAMES)}, {stack}) as (rule, replies)")
    return out.select(
        "rule",
        F.col("replies").cast("bigint").alias("replies"),
        F.try_divide(F.col("replies"), F.col("_n")).cast("double").alias("share"),
    )


def truncation_rules_by_preset(spark: SparkSession, folder: str) -> DataFrame:
    """Per preset and rule: successful replies with a body where the rule fired, and their share.

    Every preset with such replies gets all nine rules (zero counts kept), and
    a null preset is its own group. One aggregate per preset, combined on the
    map side, so a preset holding most replies costs no more than the others.
    """
    r = _ok_replies(spark, folder, "preset", "body").filter(F.col("body").isNotNull())
    flags = TR.truncation_flags(r, "body")
    sums = flags.groupBy("preset").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(name).alias(name) for name in TR.RULE_NAMES],
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in TR.RULE_NAMES)
    out = sums.selectExpr("preset", "_n", f"stack({len(TR.RULE_NAMES)}, {stack}) as (rule, replies)")
    return out.select(
        "preset",
        "rule",
        F.col("replies").cast("bigint").alias("replies"),
        F.try_divide(F.col("replies"), F.col("_n")).cast("double").alias("share"),
    )


def truncation_rate_by_preset(spark: SparkSession, folder: str) -> DataFrame:
    """Share of successful replies that look cut off, per preset (null preset is a group)."""
    r = _ok_replies(spark, folder, "preset", "body").filter(F.col("body").isNotNull())
    r = TR.with_is_truncated(r, "body")
    g = r.groupBy("preset").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if("is_truncated").alias("truncated")
    )
    return g.withColumn("rate", F.try_divide(F.col("truncated"), F.col("replies")))


def truncation_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count and share of cut-off successful replies, by UTC date of ``replied_at``."""
    r = _ok_replies(spark, folder, "body", "replied_at").filter(
        F.col("body").isNotNull() & F.col("replied_at").isNotNull()
    )
    r = TR.with_is_truncated(r, "body")
    g = r.groupBy(F.to_date("replied_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if("is_truncated").alias("truncated")
    )
    return g.withColumn("rate", F.try_divide(F.col("truncated"), F.col("replies")))


def instruction_output_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Training records whose reference answer looks cut off, with the rules that fired."""
    rows = read_table(spark, folder, "instruction_rows").select("row_id", "source_file", "output")
    rows = rows.filter(F.col("output").isNotNull())
    out = TR.with_reasons(rows, "output")
    # Keep flagged rows by exploding a one-element array that is null for the
    # rest: a filter on the reasons list would be pushed below the projection
    # that computes it and evaluate every rule twice per row.
    kept = F.explode(F.when(F.size("reasons") > 0, F.array("reasons")))
    return out.select("row_id", "source_file", kept.alias("reasons"))


def audit_replies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Audit every successful reply and quarantine the truncated ones.

    Writes ``audited`` (every successful reply with its body, ``reasons`` and
    ``is_truncated``) and ``quarantine`` (the truncated ones), then returns
    ``reply_id, reasons, is_truncated`` from the audited table.
    """
    out_dir = out_dir or workspace(spark, "audit_replies")
    r = _ok_replies(spark, folder, "body")
    flagged = TR.truncation_flags(r, "body").select("reply_id", "body", "reasons", "is_truncated")
    audited = write_table(flagged, f"{out_dir}/audited")
    write_table(audited.filter(F.col("is_truncated")), f"{out_dir}/quarantine")
    return audited.select("reply_id", "reasons", "is_truncated")
