-- Result of the store_dataset_with_manifest job, stated in DuckDB SQL over the input tables.
WITH m AS (SELECT source_file, count(*) AS num_examples,
  CAST(sum(coalesce(octet_length(encode(instruction)), 0) + coalesce(octet_length(encode(input)), 0) + coalesce(octet_length(encode(output)), 0) + coalesce(octet_length(encode(system)), 0)) AS BIGINT) AS dataset_size
  FROM instruction_rows GROUP BY source_file)
SELECT m.source_file, m.num_examples, m.dataset_size, s.num_bytes AS download_size, s.num_bytes + m.dataset_size AS size_in_bytes
FROM m LEFT JOIN source_files s ON m.source_file = s.source_file
