-- Result of the route_prompts_by_task job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts)
SELECT dp.prompt_id, dp.task, tr.preset FROM dp LEFT JOIN task_routes tr ON dp.task = tr.task WHERE dp.task IS NOT NULL
