-- Result of the replies_with_config_in_force job, stated in DuckDB SQL over the input tables.
WITH valid AS (
  SELECT config_id, run_name, written_at,
    CASE WHEN json_type(config_json, '$.r') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(config_json, '$.r') AS INTEGER) END AS r,
    CASE WHEN json_type(config_json, '$.lora_alpha') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(config_json, '$.lora_alpha') AS INTEGER) END AS lora_alpha
  FROM adapter_configs WHERE CASE WHEN json_valid(config_json) THEN json_type(config_json) = 'OBJECT' ELSE false END),
loaded AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY written_at ORDER BY config_id DESC) = 1)
SELECT reply_id, config_id, run_name, r, lora_alpha
FROM chat_replies ASOF LEFT JOIN loaded ON sent_at >= written_at
