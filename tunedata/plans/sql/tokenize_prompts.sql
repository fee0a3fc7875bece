-- Result of the tokenize_prompts job, stated in DuckDB SQL over the input tables.
WITH t AS (SELECT row_id, list_append(list_transform(regexp_extract_all(hex(encode(('用户：' || coalesce(instruction, 'None') || CASE WHEN input IS NOT NULL AND input <> '' THEN chr(10) || input ELSE '' END || chr(10) || '助手：' || coalesce(output, 'None')))), '..'), lambda h: ('0x' || h)::INTEGER), 256) AS ids FROM instruction_rows)
SELECT row_id, ids, CAST(len(ids) AS INTEGER) AS n_ids FROM t
