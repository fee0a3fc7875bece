-- Result of the truncation_rule_counts job, stated in DuckDB SQL over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
ok AS (SELECT body AS t FROM chat_replies WHERE status_code = 200 AND body IS NOT NULL),
flags AS (SELECT (length(t) > 0 AND strpos('。！？.!?', right(t, 1)) = 0) AS sentence_incomplete, (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('，,：:；;', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) AS punctuation_missing, (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('的地得在是', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) AS word_incomplete, (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('一二三四五六七八九十', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) AS number_incomplete, (length(right(rtrim(t, (SELECT w FROM ws)), 1)) = 1 AND strpos('而且但是因为所以', right(rtrim(t, (SELECT w FROM ws)), 1)) > 0) AS conjunction_incomplete, (((length(t) - length(replace(t, '"', ''))) + (length(t) - length(replace(t, '''', '')))) % 2 = 1) AS quote_mismatch, ((length(t) - length(replace(t, '(', ''))) <> (length(t) - length(replace(t, ')', ''))) OR (length(t) - length(replace(t, '（', ''))) <> (length(t) - length(replace(t, '）', ''))) OR (length(t) - length(replace(t, '[', ''))) <> (length(t) - length(replace(t, ']', ''))) OR (length(t) - length(replace(t, '【', ''))) <> (length(t) - length(replace(t, '】', '')))) AS bracket_mismatch, (length(trim(t, (SELECT w FROM ws))) < 10) AS too_short, (contains(t, '...') OR contains(t, '。。。')) AS ellipsis FROM ok),
n AS (SELECT count(*) AS n FROM ok)
SELECT 'sentence_incomplete' AS rule, CAST(count(*) FILTER (WHERE sentence_incomplete) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE sentence_incomplete) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'punctuation_missing' AS rule, CAST(count(*) FILTER (WHERE punctuation_missing) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE punctuation_missing) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'word_incomplete' AS rule, CAST(count(*) FILTER (WHERE word_incomplete) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE word_incomplete) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'number_incomplete' AS rule, CAST(count(*) FILTER (WHERE number_incomplete) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE number_incomplete) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'conjunction_incomplete' AS rule, CAST(count(*) FILTER (WHERE conjunction_incomplete) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE conjunction_incomplete) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'quote_mismatch' AS rule, CAST(count(*) FILTER (WHERE quote_mismatch) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE quote_mismatch) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'bracket_mismatch' AS rule, CAST(count(*) FILTER (WHERE bracket_mismatch) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE bracket_mismatch) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'too_short' AS rule, CAST(count(*) FILTER (WHERE too_short) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE too_short) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
UNION ALL
SELECT 'ellipsis' AS rule, CAST(count(*) FILTER (WHERE ellipsis) AS BIGINT) AS replies, CAST(count(*) FILTER (WHERE ellipsis) AS DOUBLE) / (SELECT n FROM n) AS share FROM flags
