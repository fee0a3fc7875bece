-- Result of the max_length_for_coverage job, stated in DuckDB SQL over the input tables.
WITH t AS (SELECT octet_length(encode(('用户：' || coalesce(instruction, 'None') || CASE WHEN input IS NOT NULL AND input <> '' THEN chr(10) || input ELSE '' END || chr(10) || '助手：' || coalesce(output, 'None')))) + 1 AS n FROM instruction_rows),
c AS (SELECT L, CAST(count(*) FILTER (WHERE n <= L) AS DOUBLE) / count(*) AS coverage FROM t, (SELECT unnest([64, 128, 256, 512, 1024, 2048, 4096, 8192, 16384, 32768, 65536]) AS L) GROUP BY L),
best AS (SELECT min(L) AS L FROM c WHERE coverage >= 0.95)
SELECT CAST(best.L AS INTEGER) AS max_length, c.coverage FROM best LEFT JOIN c ON c.L = best.L
