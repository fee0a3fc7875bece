-- Result of the invalid_instruction_records job, stated in DuckDB SQL over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT row_id, source_file, CASE WHEN instruction IS NULL THEN 'instruction_null' WHEN output IS NULL THEN 'output_null'
  WHEN length(trim(instruction, (SELECT w FROM ws))) = 0 THEN 'instruction_blank' WHEN length(trim(output, (SELECT w FROM ws))) = 0 THEN 'output_blank' END AS reason
  FROM instruction_rows)
SELECT * FROM r WHERE reason IS NOT NULL
