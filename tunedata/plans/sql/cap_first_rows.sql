-- Result of the cap_first_rows job, stated in DuckDB SQL over the input tables.
SELECT row_id, source_file, instruction, input, output, system, loaded_at FROM instruction_rows ORDER BY row_id LIMIT 1000
