-- Result of the router_task_disagreement job, stated in DuckDB SQL over the input tables.
WITH dp AS (SELECT DISTINCT * FROM chat_prompts),
j AS (SELECT tr.preset AS task_preset, CASE WHEN dp.preference IN ('standard', 'high_quality', 'fast', 'creative', 'analytical', 'long_form') THEN dp.preference WHEN dp.text IS NULL THEN NULL WHEN contains(lower(dp.text), '写') OR contains(lower(dp.text), '创作') OR contains(lower(dp.text), '诗') OR contains(lower(dp.text), '故事') OR contains(lower(dp.text), '想象') OR contains(lower(dp.text), '创意') THEN 'creative' WHEN contains(lower(dp.text), '解释') OR contains(lower(dp.text), '分析') OR contains(lower(dp.text), '比较') OR contains(lower(dp.text), '原理') OR contains(lower(dp.text), '为什么') OR contains(lower(dp.text), '如何') THEN 'analytical' WHEN contains(lower(dp.text), '详细') OR contains(lower(dp.text), '完整') OR contains(lower(dp.text), '全面') OR contains(lower(dp.text), '深入') OR contains(lower(dp.text), '具体') THEN 'long_form' WHEN contains(lower(dp.text), '简单') OR contains(lower(dp.text), '快速') OR contains(lower(dp.text), '简要') OR contains(lower(dp.text), '概括') THEN 'fast' WHEN length(dp.text) > 100 THEN 'analytical' WHEN length(dp.text) > 50 THEN 'standard' ELSE 'fast' END AS input_preset FROM dp JOIN task_routes tr ON dp.task = tr.task WHERE dp.text IS NOT NULL)
SELECT task_preset, input_preset, count(*) AS prompts FROM j WHERE task_preset <> input_preset GROUP BY ALL
