-- Rows of each of the eight tables after a bulk load of the valid lines.
SELECT t.table_name, count(f.valid) FILTER (WHERE f.valid) AS row_count
FROM tables t LEFT JOIN flags f ON f.table_name = t.table_name
GROUP BY t.table_name
