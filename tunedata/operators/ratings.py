"""Human ratings of replies: latest rating per rater, means, weighted scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.functions import quality as Q
from tunedata.sources.tables import keep_latest

SCORES = ["relevance", "language_quality", "generation_speed"]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (reply_id, rater): latest ``rated_at``, ties to the larger ``rating_id``."""
    return keep_latest(ratings, ["reply_id", "rater"], [F.col("rated_at"), F.col("rating_id")])


def rating_means(latest: DataFrame) -> DataFrame:
    """Per reply: ``raters`` and the mean of each score's non-null kept values."""
    return latest.groupBy("reply_id").agg(
        F.count(F.lit(1)).alias("raters"), *[F.avg(s).alias(s) for s in SCORES]
    )


def scored_replies(replies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Successful, rated replies with the three rating means and the 0-100 score.

    Missing rating means count 0; the text components come from the body.
    """
    means = rating_means(latest_ratings(ratings))
    body = F.col("body")
    text_scores = {
        "has_content": Q.has_content_score(body),
        "sufficient_length": Q.sufficient_length_score(body),
        "completeness": Q.completeness_score(body),
    }
    # Scored on the scan: the join then moves three numbers per reply, not its body.
    ok = replies.filter(F.col("status_code") == 200).select(
        "reply_id", "preset", *[c.alias(n) for n, c in text_scores.items()]
    )
    j = ok.join(means, "reply_id", "inner")
    j = j.withColumns({s: F.coalesce(F.col(s), F.lit(0.0)) for s in SCORES})
    return j.withColumn("score", Q.quality_score({n: F.col(n) for n in [*text_scores, *SCORES]})).drop(*text_scores)
