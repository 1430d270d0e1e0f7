-- NULLs in every required column of the stored warehouse tables.
SELECT 'regions' AS table_name, 'r_regionkey' AS column_name, count(*) FILTER (WHERE r_regionkey IS NULL) AS null_count FROM regions
UNION ALL SELECT 'nations', 'n_nationkey', count(*) FILTER (WHERE n_nationkey IS NULL) FROM nations
UNION ALL SELECT 'nations', 'n_regionkey', count(*) FILTER (WHERE n_regionkey IS NULL) FROM nations
UNION ALL SELECT 'suppliers', 's_suppkey', count(*) FILTER (WHERE s_suppkey IS NULL) FROM suppliers
UNION ALL SELECT 'suppliers', 's_nationkey', count(*) FILTER (WHERE s_nationkey IS NULL) FROM suppliers
UNION ALL SELECT 'parts', 'p_partkey', count(*) FILTER (WHERE p_partkey IS NULL) FROM parts
UNION ALL SELECT 'partsupps', 'ps_partkey', count(*) FILTER (WHERE ps_partkey IS NULL) FROM partsupps
UNION ALL SELECT 'partsupps', 'ps_suppkey', count(*) FILTER (WHERE ps_suppkey IS NULL) FROM partsupps
UNION ALL SELECT 'customers', 'c_custkey', count(*) FILTER (WHERE c_custkey IS NULL) FROM customers
UNION ALL SELECT 'customers', 'c_nationkey', count(*) FILTER (WHERE c_nationkey IS NULL) FROM customers
UNION ALL SELECT 'purchase_orders', 'o_orderkey', count(*) FILTER (WHERE o_orderkey IS NULL) FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'o_custkey', count(*) FILTER (WHERE o_custkey IS NULL) FROM purchase_orders
UNION ALL SELECT 'order_lines', 'l_orderkey', count(*) FILTER (WHERE l_orderkey IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_partkey', count(*) FILTER (WHERE l_partkey IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_suppkey', count(*) FILTER (WHERE l_suppkey IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_linenumber', count(*) FILTER (WHERE l_linenumber IS NULL) FROM order_lines
