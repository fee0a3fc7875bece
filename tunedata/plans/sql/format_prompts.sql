-- Result of the format_prompts job, stated in DuckDB SQL over the input tables.
SELECT row_id, ('用户：' || coalesce(instruction, 'None') || CASE WHEN input IS NOT NULL AND input <> '' THEN chr(10) || input ELSE '' END || chr(10) || '助手：' || coalesce(output, 'None')) AS prompt FROM instruction_rows
