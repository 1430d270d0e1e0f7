-- One health row per stored table: size, NULL required values, over-width text,
-- repeated key values and rows orphaned in at least one reference.
SELECT 'regions' AS table_name, count(*) AS row_count,
  count(*) FILTER (WHERE r_regionkey IS NULL) AS null_required,
  count(*) FILTER (WHERE length(rtrim(r_name)) > 25) + count(*) FILTER (WHERE length(r_comment) > 152) AS over_width,
  (SELECT count(*) FROM (SELECT r_regionkey FROM regions GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  0 AS orphan_rows
FROM regions
UNION ALL
SELECT 'nations', count(*),
  count(*) FILTER (WHERE n_nationkey IS NULL) + count(*) FILTER (WHERE n_regionkey IS NULL),
  count(*) FILTER (WHERE length(rtrim(n_name)) > 25) + count(*) FILTER (WHERE length(n_comment) > 152),
  (SELECT count(*) FROM (SELECT n_nationkey FROM nations GROUP BY 1 HAVING count(*) > 1)),
  count(*) FILTER (WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM regions WHERE r_regionkey IS NOT NULL))
FROM nations
UNION ALL
SELECT 'suppliers', count(*),
  count(*) FILTER (WHERE s_suppkey IS NULL) + count(*) FILTER (WHERE s_nationkey IS NULL),
  count(*) FILTER (WHERE length(rtrim(s_name)) > 25) + count(*) FILTER (WHERE length(s_address) > 40)
    + count(*) FILTER (WHERE length(rtrim(s_phone)) > 15) + count(*) FILTER (WHERE length(s_comment) > 101),
  (SELECT count(*) FROM (SELECT s_suppkey FROM suppliers GROUP BY 1 HAVING count(*) > 1)),
  count(*) FILTER (WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL))
FROM suppliers
UNION ALL
SELECT 'parts', count(*),
  count(*) FILTER (WHERE p_partkey IS NULL),
  count(*) FILTER (WHERE length(p_name) > 55) + count(*) FILTER (WHERE length(rtrim(p_mfgr)) > 25)
    + count(*) FILTER (WHERE length(rtrim(p_brand)) > 10) + count(*) FILTER (WHERE length(p_type) > 25)
    + count(*) FILTER (WHERE length(rtrim(p_container)) > 10) + count(*) FILTER (WHERE length(p_comment) > 23),
  (SELECT count(*) FROM (SELECT p_partkey FROM parts GROUP BY 1 HAVING count(*) > 1)),
  0
FROM parts
UNION ALL
SELECT 'partsupps', count(*),
  count(*) FILTER (WHERE ps_partkey IS NULL) + count(*) FILTER (WHERE ps_suppkey IS NULL),
  count(*) FILTER (WHERE length(ps_comment) > 199),
  (SELECT count(*) FROM (SELECT ps_partkey, ps_suppkey FROM partsupps GROUP BY 1, 2 HAVING count(*) > 1)),
  count(*) FILTER (WHERE (ps_partkey IS NOT NULL AND ps_partkey NOT IN (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL))
                      OR (ps_suppkey IS NOT NULL AND ps_suppkey NOT IN (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL)))
FROM partsupps
UNION ALL
SELECT 'customers', count(*),
  count(*) FILTER (WHERE c_custkey IS NULL) + count(*) FILTER (WHERE c_nationkey IS NULL),
  count(*) FILTER (WHERE length(c_name) > 25) + count(*) FILTER (WHERE length(c_address) > 40)
    + count(*) FILTER (WHERE length(rtrim(c_phone)) > 15) + count(*) FILTER (WHERE length(rtrim(c_mktsegment)) > 10)
    + count(*) FILTER (WHERE length(c_comment) > 117),
  (SELECT count(*) FROM (SELECT c_custkey FROM customers GROUP BY 1 HAVING count(*) > 1)),
  count(*) FILTER (WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL))
FROM customers
UNION ALL
SELECT 'purchase_orders', count(*),
  count(*) FILTER (WHERE o_orderkey IS NULL) + count(*) FILTER (WHERE o_custkey IS NULL),
  count(*) FILTER (WHERE length(rtrim(o_orderstatus)) > 1) + count(*) FILTER (WHERE length(rtrim(o_orderpriority)) > 15)
    + count(*) FILTER (WHERE length(rtrim(o_clerk)) > 15) + count(*) FILTER (WHERE length(o_comment) > 79),
  (SELECT count(*) FROM (SELECT o_orderkey FROM purchase_orders GROUP BY 1 HAVING count(*) > 1)),
  count(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customers WHERE c_custkey IS NOT NULL))
FROM purchase_orders
UNION ALL
SELECT 'order_lines', count(*),
  count(*) FILTER (WHERE l_orderkey IS NULL) + count(*) FILTER (WHERE l_partkey IS NULL)
    + count(*) FILTER (WHERE l_suppkey IS NULL) + count(*) FILTER (WHERE l_linenumber IS NULL),
  count(*) FILTER (WHERE length(rtrim(l_returnflag)) > 1) + count(*) FILTER (WHERE length(rtrim(l_linestatus)) > 1)
    + count(*) FILTER (WHERE length(rtrim(l_shipinstruct)) > 25) + count(*) FILTER (WHERE length(rtrim(l_shipmode)) > 10)
    + count(*) FILTER (WHERE length(l_comment) > 44),
  (SELECT count(*) FROM (SELECT l_orderkey, l_linenumber FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1)),
  count(*) FILTER (WHERE (l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM purchase_orders WHERE o_orderkey IS NOT NULL))
                      OR (l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL))
                      OR (l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL))
                      OR (l.l_partkey IS NOT NULL AND l.l_suppkey IS NOT NULL AND NOT EXISTS (
                            SELECT 1 FROM partsupps ps WHERE ps.ps_partkey = l.l_partkey AND ps.ps_suppkey = l.l_suppkey)))
FROM order_lines l
