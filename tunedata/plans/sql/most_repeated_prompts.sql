-- Result of the most_repeated_prompts job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts),
g AS (SELECT text, count(*) AS prompts, count(DISTINCT session_id) AS sessions FROM dp WHERE text IS NOT NULL GROUP BY text),
r AS (SELECT CAST(row_number() OVER (ORDER BY prompts DESC, text ASC) AS INTEGER) AS rank, text, prompts, sessions FROM g)
SELECT * FROM r WHERE rank <= 20
