-- Result of the latest_rating_per_rater job, stated in DuckDB SQL over the input tables.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id, rater ORDER BY rated_at DESC, rating_id DESC) AS rn FROM reply_ratings) WHERE rn = 1)
SELECT reply_id, rater, rating_id, relevance, language_quality, generation_speed, rated_at FROM latest
