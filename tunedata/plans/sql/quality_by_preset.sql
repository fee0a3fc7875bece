-- Result of the quality_by_preset job, stated in DuckDB SQL over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id, rater ORDER BY rated_at DESC, rating_id DESC) AS rn FROM reply_ratings) WHERE rn = 1),
means AS (SELECT reply_id, avg(relevance) AS relevance, avg(language_quality) AS language_quality, avg(generation_speed) AS generation_speed FROM latest GROUP BY reply_id),
scored AS (
  SELECT r.reply_id, r.preset,
    20 * (CASE WHEN length(trim(r.body, (SELECT w FROM ws))) > 0 THEN 1 ELSE 0 END)
    + 20 * (CASE WHEN length(trim(r.body, (SELECT w FROM ws))) >= 10 THEN 1 ELSE 0 END)
    + 20 * (CASE WHEN length(r.body) > 0 AND strpos('。！？.!?', right(r.body, 1)) > 0 THEN 1 ELSE 0 END)
    + 20 * coalesce(m.relevance, 0) + 10 * coalesce(m.language_quality, 0) + 10 * coalesce(m.generation_speed, 0) AS score,
    coalesce(m.relevance, 0.0) AS relevance, coalesce(m.language_quality, 0.0) AS language_quality, coalesce(m.generation_speed, 0.0) AS generation_speed
  FROM chat_replies r JOIN means m ON r.reply_id = m.reply_id WHERE r.status_code = 200)
SELECT preset, count(*) AS replies, avg(score) AS mean_score FROM scored GROUP BY preset
