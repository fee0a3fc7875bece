"""Human ratings: current rating per rater, means and quality scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.functions.quality import quality_score
from tunedata.functions.text import has_content
from tunedata.functions.truncation import with_is_truncated
from tunedata.operators import ratings as RT
from tunedata.operators.dedupe import distinct_prompts
from tunedata.operators.rater_effects import fit_effects
from tunedata.operators.sampling import top_per_group
from tunedata.sources.tables import KeyedTable, read_table, workspace, write_table

RATING_COLS = ["reply_id", "rater", "rating_id", *RT.SCORES, "rated_at"]


def latest_rating_per_rater(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ratings into a current-ratings table keyed by (reply_id, rater).

    The merge keeps, per key, the rating with the latest ``rated_at`` (ties:
    larger ``rating_id``), so merging an older rating later changes nothing.
    """
    out_dir = out_dir or workspace(spark, "latest_rating_per_rater")
    table = KeyedTable(spark, f"{out_dir}/current_ratings", ["reply_id", "rater"], ["rated_at", "rating_id"])
    batch = read_table(spark, folder, "reply_ratings").select(*RATING_COLS)
    table.merge(batch)
    return table.current()


def reply_rating_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated reply: number of current raters and the mean of each score."""
    latest = RT.latest_ratings(read_table(spark, folder, "reply_ratings"))
    return RT.rating_means(latest)


def score_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The 0-100 weighted quality score of every rated successful reply."""
    s = RT.scored_replies(read_table(spark, folder, "chat_replies"), read_table(spark, folder, "reply_ratings"))
    return s.select("reply_id", "score", *RT.SCORES)


def quality_by_preset(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quality score of rated successful replies per preset (null preset is a group)."""
    s = RT.scored_replies(read_table(spark, folder, "chat_replies"), read_table(spark, folder, "reply_ratings"))
    return s.groupBy("preset").agg(F.count(F.lit(1)).alias("replies"), F.avg("score").alias("mean_score"))


def top_replies_by_quality(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-scored rated replies per preset, ties to the smaller reply_id."""
    s = RT.scored_replies(read_table(spark, folder, "chat_replies"), read_table(spark, folder, "reply_ratings"))
    s = s.filter(F.col("preset").isNotNull())
    top = top_per_group(s, "preset", k, [F.col("score").desc(), F.col("reply_id").asc()])
    return top.select("preset", F.col("rank").cast("int"), "reply_id", "score")


def collect_feedback_records(
    spark: SparkSession, folder: str, min_score: float = 80.0, out_dir: str | None = None
) -> DataFrame:
    """Well-rated, complete answers as new instruction records, the best one per question text.

    The records are written as JSON Lines files to ``out_dir/records``, ready for training, and
    with their reply and score to ``out_dir/scored``, which is returned. Winners are chosen by a
    digest of the question, so only their texts are moved.
    """
    out_dir = out_dir or workspace(spark, "collect_feedback_records")
    means = RT.rating_means(RT.latest_ratings(read_table(spark, folder, "reply_ratings")))
    # An answer that isn't cut off has full marks for its text.
    marks = {n: F.lit(1.0) for n in ("has_content", "sufficient_length", "completeness")}
    score = F.round(quality_score(marks | {s: F.col(s) for s in RT.SCORES}), 6)
    scores = means.select("reply_id", score.alias("score")).filter(F.col("score") >= min_score)
    replies = read_table(spark, folder, "chat_replies").filter("status_code = 200 AND body IS NOT NULL")
    prompts = read_table(spark, folder, "chat_prompts").filter(has_content("text"))
    whole = with_is_truncated(replies.select("reply_id", "prompt_id", "body"), "body").filter("NOT is_truncated")
    questions = distinct_prompts(prompts.select("prompt_id", F.sha2("text", 256).alias("question")), ["question"])
    rated = whole.select("reply_id", "prompt_id").join(scores, "reply_id").join(questions, "prompt_id")
    best = rated.groupBy("question").agg(
        F.max_by(F.struct("reply_id", "prompt_id", "score"), F.struct("score", -F.col("reply_id"))).alias("best")
    ).select("best.*")
    records = best.join(distinct_prompts(prompts, ["text"]), "prompt_id").join(
        replies.select("reply_id", "body"), "reply_id"
    ).select(
        "reply_id", F.col("text").alias("instruction"), F.lit("").alias("input"), F.col("body").alias("output"),
        F.lit("").alias("system"), "score",
    )
    scored = write_table(records, f"{out_dir}/scored")
    scored.select("instruction", "input", "output", "system").write.json(f"{out_dir}/records")
    return scored


def rater_adjusted_scores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each rated reply's scores with the habits of strict and lenient raters evened out.

    Every rater's effect per score is written to ``out_dir/rater_effects``.
    """
    out_dir = out_dir or workspace(spark, "rater_adjusted_scores")
    latest = write_table(RT.latest_ratings(read_table(spark, folder, "reply_ratings")), f"{out_dir}/latest")
    replies, _ = fit_effects(latest, "reply_id", "rater", RT.SCORES, out_dir)
    adjusted = replies.groupBy("reply_id").agg(
        *(F.max(F.when(F.col("score") == s, F.col("mean") + F.col("effect"))).alias(s) for s in RT.SCORES)
    )
    return latest.select("reply_id").distinct().join(adjusted, "reply_id", "left")
