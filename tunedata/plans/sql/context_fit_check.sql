-- Result of the context_fit_check job, stated in DuckDB SQL over the input tables.
SELECT r.reply_id, p.max_new_tokens,
  CASE WHEN p.max_new_tokens IS NOT NULL THEN r.prompt_tokens + p.max_new_tokens <= 2048 END AS fits,
  CAST(CASE WHEN p.max_new_tokens IS NOT NULL THEN greatest(r.prompt_tokens + p.max_new_tokens - 2048, 0) END AS INTEGER) AS overflow
FROM chat_replies r LEFT JOIN decoding_presets p ON r.preset = p.preset
