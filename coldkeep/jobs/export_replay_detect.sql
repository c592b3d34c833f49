WITH per_line AS (SELECT source_table, export_id, file_key, line_no, count(*) AS n FROM kv_export_lines GROUP BY ALL)
SELECT source_table, export_id, max(n) AS copies, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows FROM per_line GROUP BY 1, 2 HAVING max(n) > 1
