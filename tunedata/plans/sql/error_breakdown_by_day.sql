-- Result of the error_breakdown_by_day job, stated in DuckDB SQL over the input tables.
WITH a AS (SELECT CAST(sent_at AS DATE) AS day, CASE WHEN status_code IS NULL THEN 'transport' WHEN status_code = 200 THEN 'ok' ELSE 'http_' || CAST(status_code AS VARCHAR) END AS outcome FROM chat_replies),
g AS (SELECT day, outcome, count(*) AS attempts FROM a GROUP BY ALL)
SELECT day, outcome, attempts, CAST(attempts AS DOUBLE) / sum(attempts) OVER (PARTITION BY day) AS share FROM g
