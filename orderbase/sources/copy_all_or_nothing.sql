-- All-or-nothing copy: a table loads only when every line of its files is valid.
SELECT t.table_name,
       count(f.valid) FILTER (WHERE NOT f.valid) = 0 AS loaded,
       CASE WHEN count(f.valid) FILTER (WHERE NOT f.valid) = 0 THEN count(f.valid) ELSE 0 END
         AS row_count
FROM tables t LEFT JOIN flags f ON f.table_name = t.table_name
GROUP BY t.table_name
