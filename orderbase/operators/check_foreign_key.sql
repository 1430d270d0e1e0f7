-- Child rows whose non-NULL reference matches no parent row, per declared reference.
SELECT 'nations' AS child_table, 'n_regionkey' AS child_columns, 'regions' AS parent_table,
  count(*) FILTER (WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM regions WHERE r_regionkey IS NOT NULL)) AS orphan_rows FROM nations
UNION ALL SELECT 'suppliers', 's_nationkey', 'nations',
  count(*) FILTER (WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL)) FROM suppliers
UNION ALL SELECT 'customers', 'c_nationkey', 'nations',
  count(*) FILTER (WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL)) FROM customers
UNION ALL SELECT 'partsupps', 'ps_partkey', 'parts',
  count(*) FILTER (WHERE ps_partkey IS NOT NULL AND ps_partkey NOT IN (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL)) FROM partsupps
UNION ALL SELECT 'partsupps', 'ps_suppkey', 'suppliers',
  count(*) FILTER (WHERE ps_suppkey IS NOT NULL AND ps_suppkey NOT IN (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL)) FROM partsupps
UNION ALL SELECT 'purchase_orders', 'o_custkey', 'customers',
  count(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customers WHERE c_custkey IS NOT NULL)) FROM purchase_orders
UNION ALL SELECT 'order_lines', 'l_orderkey', 'purchase_orders',
  count(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM purchase_orders WHERE o_orderkey IS NOT NULL)) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_partkey', 'parts',
  count(*) FILTER (WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL)) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_suppkey', 'suppliers',
  count(*) FILTER (WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL)) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_partkey,l_suppkey', 'partsupps',
  count(*) FILTER (WHERE l.l_partkey IS NOT NULL AND l.l_suppkey IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM partsupps ps WHERE ps.ps_partkey = l.l_partkey AND ps.ps_suppkey = l.l_suppkey)) FROM order_lines l
