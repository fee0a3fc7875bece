-- Result of the invalid_preferences job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts)
SELECT preference, count(*) AS prompts, count(DISTINCT session_id) AS sessions FROM dp
WHERE preference IS NOT NULL AND preference NOT IN (SELECT preset FROM decoding_presets) GROUP BY preference
