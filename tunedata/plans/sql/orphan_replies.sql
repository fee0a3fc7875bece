-- Result of the orphan_replies job, stated in DuckDB SQL over the input tables.
SELECT reply_id, prompt_id, attempt, status_code, sent_at FROM chat_replies
WHERE prompt_id NOT IN (SELECT prompt_id FROM chat_prompts)
