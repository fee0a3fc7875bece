-- Result of the reply_rating_means job, stated in DuckDB SQL over the input tables.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id, rater ORDER BY rated_at DESC, rating_id DESC) AS rn FROM reply_ratings) WHERE rn = 1)
SELECT reply_id, count(*) AS raters, avg(relevance) AS relevance, avg(language_quality) AS language_quality, avg(generation_speed) AS generation_speed
FROM latest GROUP BY reply_id
