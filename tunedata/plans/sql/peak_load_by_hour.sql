-- Result of the peak_load_by_hour job, stated in DuckDB SQL over the input tables.
WITH spans AS (
  SELECT sent_at, replied_at, coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS tokens
  FROM chat_replies WHERE replied_at > sent_at),
changes AS (SELECT sent_at AS moment, 1 AS n, tokens AS t FROM spans UNION ALL SELECT replied_at, -1, -tokens FROM spans),
states AS (
  SELECT moment, lead(moment) OVER (ORDER BY moment) AS until, sum(n) OVER (ORDER BY moment) AS n, sum(t) OVER (ORDER BY moment) AS t
  FROM (SELECT moment, sum(n) AS n, sum(t) AS t FROM changes GROUP BY moment)),
hours AS (
  SELECT unnest(range(date_trunc('hour', moment), until, INTERVAL 1 HOUR)) AS hour, n, t FROM states WHERE n > 0)
SELECT hour, CAST(max(n) AS BIGINT) AS peak_requests, CAST(max(t) AS BIGINT) AS peak_tokens FROM hours GROUP BY hour
