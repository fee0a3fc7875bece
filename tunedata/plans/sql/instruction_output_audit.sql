-- Result of the instruction_output_audit job, stated in DuckDB SQL over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT row_id, source_file, list_filter([CASE WHEN (length(output) > 0 AND strpos('。！？.!?', right(output, 1)) = 0) THEN 'sentence_incomplete' END, CASE WHEN (length(right(rtrim(output, (SELECT w FROM ws)), 1)) = 1 AND strpos('，,：:；;', right(rtrim(output, (SELECT w FROM ws)), 1)) > 0) THEN 'punctuation_missing' END, CASE WHEN (length(right(rtrim(output, (SELECT w FROM ws)), 1)) = 1 AND strpos('的地得在是', right(rtrim(output, (SELECT w FROM ws)), 1)) > 0) THEN 'word_incomplete' END, CASE WHEN (length(right(rtrim(output, (SELECT w FROM ws)), 1)) = 1 AND strpos('一二三四五六七八九十', right(rtrim(output, (SELECT w FROM ws)), 1)) > 0) THEN 'number_incomplete' END, CASE WHEN (length(right(rtrim(output, (SELECT w FROM ws)), 1)) = 1 AND strpos('而且但是因为所以', right(rtrim(output, (SELECT w FROM ws)), 1)) > 0) THEN 'conjunction_incomplete' END, CASE WHEN (((length(output) - length(replace(output, '"', ''))) + (length(output) - length(replace(output, '''', '')))) % 2 = 1) THEN 'quote_mismatch' END, CASE WHEN ((length(output) - length(replace(output, '(', ''))) <> (length(output) - length(replace(output, ')', ''))) OR (length(output) - length(replace(output, '（', ''))) <> (length(output) - length(replace(output, '）', ''))) OR (length(output) - length(replace(output, '[', ''))) <> (length(output) - length(replace(output, ']', ''))) OR (length(output) - length(replace(output, '【', ''))) <> (length(output) - length(replace(output, '】', '')))) THEN 'bracket_mismatch' END, CASE WHEN (length(trim(output, (SELECT w FROM ws))) < 10) THEN 'too_short' END, CASE WHEN (contains(output, '...') OR contains(output, '。。。')) THEN 'ellipsis' END], lambda x: x IS NOT NULL) AS reasons FROM instruction_rows WHERE output IS NOT NULL)
SELECT row_id, source_file, reasons FROM r WHERE len(reasons) > 0
