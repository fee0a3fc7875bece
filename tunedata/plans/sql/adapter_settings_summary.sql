-- Result of the adapter_settings_summary job, stated in DuckDB SQL over the input tables.
WITH parsed AS (
  SELECT *, CASE WHEN config_json IS NULL THEN 'null' WHEN NOT json_valid(config_json) THEN 'malformed'
                 WHEN json_type(config_json) <> 'OBJECT' THEN 'not_object' END AS reason FROM adapter_configs),
valid AS (
  SELECT *,
    CASE WHEN json_type(config_json, '$.r') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(config_json, '$.r') AS INTEGER) END AS r,
    CASE WHEN json_type(config_json, '$.lora_alpha') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(config_json, '$.lora_alpha') AS INTEGER) END AS lora_alpha,
    CASE WHEN json_type(config_json, '$.target_modules') = 'ARRAY' THEN CAST(json_extract(config_json, '$.target_modules') AS VARCHAR[]) END AS target_modules,
    CASE WHEN json_type(config_json, '$.base_model_name_or_path') = 'VARCHAR' THEN json_extract_string(config_json, '$.base_model_name_or_path') END AS base_model
  FROM parsed WHERE reason IS NULL)
SELECT r, lora_alpha, array_to_string(target_modules, ',') AS modules, count(*) AS configs, count(DISTINCT run_name) AS runs FROM valid GROUP BY ALL
