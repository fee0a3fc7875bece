-- Result of the split_counts job, stated in DuckDB SQL over the input tables.
WITH t AS (SELECT count(*) AS total FROM instruction_rows),
u AS (SELECT total, least(total, 1000) AS used FROM t)
SELECT total, used, used - CAST(ceil(0.1::DOUBLE * used) AS BIGINT) AS train, CAST(ceil(0.1::DOUBLE * used) AS BIGINT) AS test FROM u
