-- Result of the attach_preset_params job, stated in DuckDB SQL over the input tables.
SELECT r.reply_id, r.preset, p.max_new_tokens, p.temperature, p.do_sample, p.top_p, p.top_k, p.repetition_penalty,
  p.length_penalty, p.no_repeat_ngram_size, p.early_stopping, p.num_beams, p.num_beam_groups, p.diversity_penalty
FROM chat_replies r LEFT JOIN decoding_presets p ON r.preset = p.preset
