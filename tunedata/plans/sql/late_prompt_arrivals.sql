-- Result of the late_prompt_arrivals job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts)
SELECT CAST(received_at AS DATE) AS day, count(*) AS prompts,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(received_at) > 3600000000) AS late,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(received_at)) / 1000000.0) AS BIGINT) AS max_lag_s
FROM dp GROUP BY 1
