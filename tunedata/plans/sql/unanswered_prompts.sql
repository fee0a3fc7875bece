-- Result of the unanswered_prompts job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts),
per AS (SELECT prompt_id, count(*) AS n, bool_or(coalesce(status_code = 200, false)) AS ok FROM chat_replies GROUP BY prompt_id)
SELECT dp.prompt_id, CAST(coalesce(per.n, 0) AS INTEGER) AS attempts, dp.received_at
FROM dp LEFT JOIN per ON dp.prompt_id = per.prompt_id WHERE NOT coalesce(per.ok, false)
