-- Result of the top_sessions_by_prompts job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts),
g AS (SELECT session_id, count(*) AS prompts, min(received_at) AS first_at, max(received_at) AS last_at FROM dp GROUP BY session_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY prompts DESC, session_id ASC) AS INTEGER) AS rank FROM g)
SELECT session_id, prompts, first_at, last_at, rank FROM r WHERE rank <= 20
