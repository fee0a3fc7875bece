-- Result of the prompt_reply_pairs job, stated in DuckDB SQL over the input tables.
WITH pt AS (SELECT DISTINCT prompt_id, text FROM chat_prompts),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, reply_id DESC) AS rn FROM chat_replies WHERE status_code = 200) WHERE rn = 1)
SELECT pt.prompt_id, pt.text, best.reply_id, best.preset, best.body, best.replied_at FROM pt JOIN best ON pt.prompt_id = best.prompt_id
