-- Result of the invalid_adapter_configs job, stated in DuckDB SQL over the input tables.
WITH parsed AS (
  SELECT *, CASE WHEN config_json IS NULL THEN 'null' WHEN NOT json_valid(config_json) THEN 'malformed'
                 WHEN json_type(config_json) <> 'OBJECT' THEN 'not_object' END AS reason FROM adapter_configs)
SELECT config_id, run_name, reason FROM parsed WHERE reason IS NOT NULL
