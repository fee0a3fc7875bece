-- Result of the completion_over_budget job, stated in DuckDB SQL over the input tables.
SELECT r.reply_id, r.preset, r.completion_tokens, p.max_new_tokens, r.completion_tokens - p.max_new_tokens AS excess
FROM chat_replies r JOIN decoding_presets p ON r.preset = p.preset
WHERE r.status_code = 200 AND r.completion_tokens IS NOT NULL AND r.completion_tokens > p.max_new_tokens
