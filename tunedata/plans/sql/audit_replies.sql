-- Result of the audit_replies job, stated in DuckDB SQL over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
ok AS (SELECT reply_id, body AS t FROM chat_replies WHERE status_code = 200)
SELECT reply_id,
  CASE WHEN t IS NOT NULL THEN list_filter([CASE WHEN (length(t) > 0 AND strpos('。！？.!?', right(t, 1)) = 0) THEN 'sentence_incomplete' END, CASE WHEN (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('，,：:；;', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) THEN 'punctuation_missing' END, CASE WHEN (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('的地得在是', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) THEN 'word_incomplete' END, CASE WHEN (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('一二三四五六七八九十', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) THEN 'number_incomplete' END, CASE WHEN (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('而且但是因为所以', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) THEN 'conjunction_incomplete' END, CASE WHEN (((length(t) - length(replace(t, '"', ''))) + (length(t) - length(replace(t, '''', '')))) % 2 = 1) THEN 'quote_mismatch' END, CASE WHEN ((length(t) - length(replace(t, '(', ''))) <> (length(t) - length(replace(t, ')', ''))) OR (length(t) - length(replace(t, '（', ''))) <> (length(t) - length(replace(t, '）', ''))) OR (length(t) - length(replace(t, '[', ''))) <> (length(t) - length(replace(t, ']', ''))) OR (length(t) - length(replace(t, '【', ''))) <> (length(t) - length(replace(t, '】', '')))) THEN 'bracket_mismatch' END, CASE WHEN (length(trim(t, (SELECT w FROM ws))) < 10) THEN 'too_short' END, CASE WHEN (contains(t, '...') OR contains(t, '。。。')) THEN 'ellipsis' END], lambda x: x IS NOT NULL) END AS reasons,
  CASE WHEN t IS NOT NULL THEN ((length(t) > 0 AND strpos('。！？.!?', right(t, 1)) = 0) OR (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('，,：:；;', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) OR (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('的地得在是', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) OR (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('一二三四五六七八九十', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) OR (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('而且但是因为所以', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) OR (((length(t) - length(replace(t, '"', ''))) + (length(t) - length(replace(t, '''', '')))) % 2 = 1) OR ((length(t) - length(replace(t, '(', ''))) <> (length(t) - length(replace(t, ')', ''))) OR (length(t) - length(replace(t, '（', ''))) <> (length(t) - length(replace(t, '）', ''))) OR (length(t) - length(replace(t, '[', ''))) <> (length(t) - length(replace(t, ']', ''))) OR (length(t) - length(replace(t, '【', ''))) <> (length(t) - length(replace(t, '】', '')))) OR (length(trim(t, (SELECT w FROM ws))) < 10) OR (contains(t, '...') OR contains(t, '。。。'))) END AS is_truncated
FROM ok
