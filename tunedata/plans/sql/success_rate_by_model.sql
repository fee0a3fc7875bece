-- Result of the success_rate_by_model job, stated in DuckDB SQL over the input tables.
WITH pm AS (SELECT DISTINCT prompt_id, model FROM chat_prompts)
SELECT pm.model, count(*) AS attempts, count(*) FILTER (WHERE r.status_code = 200) AS ok,
  CAST(count(*) FILTER (WHERE r.status_code = 200) AS DOUBLE) / count(*) AS rate
FROM chat_replies r JOIN pm ON r.prompt_id = pm.prompt_id GROUP BY pm.model
