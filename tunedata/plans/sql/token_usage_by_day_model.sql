-- Result of the token_usage_by_day_model job, stated in DuckDB SQL over the input tables.
WITH pm AS (SELECT DISTINCT prompt_id, model FROM chat_prompts)
SELECT CAST(r.sent_at AS DATE) AS day, pm.model, count(*) AS replies,
  CAST(coalesce(sum(r.prompt_tokens), 0) AS BIGINT) AS prompt_tokens, CAST(coalesce(sum(r.completion_tokens), 0) AS BIGINT) AS completion_tokens
FROM chat_replies r JOIN pm ON r.prompt_id = pm.prompt_id WHERE r.status_code = 200 GROUP BY ALL
