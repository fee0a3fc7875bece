-- Result of the encoded_length_summary job, stated in DuckDB SQL over the input tables.
WITH t AS (SELECT octet_length(encode(('用户：' || coalesce(instruction, 'None') || CASE WHEN input IS NOT NULL AND input <> '' THEN chr(10) || input ELSE '' END || chr(10) || '助手：' || coalesce(output, 'None')))) + 1 AS n FROM instruction_rows)
SELECT count(*) AS n_examples, count(*) FILTER (WHERE n > 256) AS n_truncated, count(*) FILTER (WHERE n < 256) AS n_padded,
  count(*) FILTER (WHERE n = 256) AS n_exact, avg(n) AS mean_ids, CAST(max(n) AS BIGINT) AS max_ids FROM t
