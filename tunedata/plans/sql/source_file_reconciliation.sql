-- Result of the source_file_reconciliation job, stated in DuckDB SQL over the input tables.
WITH c AS (SELECT source_file, count(*) AS n FROM instruction_rows GROUP BY source_file)
SELECT coalesce(c.source_file, s.source_file) AS source_file, s.source_file IS NOT NULL AS registered, coalesce(c.n, 0) AS num_rows,
  CASE WHEN s.source_file IS NOT NULL AND coalesce(c.n, 0) > 0 THEN 'ok' WHEN s.source_file IS NOT NULL THEN 'empty' ELSE 'unregistered' END AS status
FROM c FULL OUTER JOIN source_files s ON c.source_file = s.source_file
