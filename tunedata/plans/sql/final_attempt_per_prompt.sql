-- Result of the final_attempt_per_prompt job, stated in DuckDB SQL over the input tables.
WITH final AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY prompt_id) AS attempts_n,
     row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, sent_at DESC, reply_id DESC) AS rn FROM chat_replies) WHERE rn = 1)
SELECT prompt_id, reply_id, attempt, CAST(attempts_n AS INTEGER) AS attempts, status_code, CASE WHEN status_code IS NULL THEN 'transport' WHEN status_code = 200 THEN 'ok' ELSE 'http_' || CAST(status_code AS VARCHAR) END AS outcome, body, error FROM final
