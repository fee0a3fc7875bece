-- Result of the dedupe_prompt_log job, stated in DuckDB SQL over the input tables.
SELECT prompt_id, session_id, text, preference, task, model, received_at, ingested_at, CAST(count(*) AS INTEGER) AS deliveries
FROM chat_prompts GROUP BY ALL
