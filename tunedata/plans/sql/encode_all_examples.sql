-- Result of the encode_all_examples job, stated in DuckDB SQL over the input tables.
WITH t AS (SELECT row_id, list_append(list_transform(regexp_extract_all(hex(encode(('用户：' || coalesce(instruction, 'None') || CASE WHEN input IS NOT NULL AND input <> '' THEN chr(10) || input ELSE '' END || chr(10) || '助手：' || coalesce(output, 'None')))), '..'), lambda h: ('0x' || h)::INTEGER), 256) AS ids FROM instruction_rows)
SELECT row_id, list_concat(ids[1:256], list_transform(range(greatest(256 - len(ids), 0)), lambda x: 257)) AS input_ids, list_concat(list_transform(range(least(len(ids), 256)), lambda x: 1), list_transform(range(greatest(256 - len(ids), 0)), lambda x: 0)) AS attention_mask, list_concat(ids[1:256], list_transform(range(greatest(256 - len(ids), 0)), lambda x: 257)) AS labels FROM t
