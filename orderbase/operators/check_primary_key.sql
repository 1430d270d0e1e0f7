-- Primary-key values held by two or more rows; parts joined by '|', NULL as 'null'.
SELECT 'regions' AS table_name, coalesce(CAST(r_regionkey AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM regions GROUP BY r_regionkey HAVING count(*) > 1
UNION ALL SELECT 'nations', coalesce(CAST(n_nationkey AS VARCHAR), 'null'), count(*) FROM nations GROUP BY n_nationkey HAVING count(*) > 1
UNION ALL SELECT 'suppliers', coalesce(CAST(s_suppkey AS VARCHAR), 'null'), count(*) FROM suppliers GROUP BY s_suppkey HAVING count(*) > 1
UNION ALL SELECT 'parts', coalesce(CAST(p_partkey AS VARCHAR), 'null'), count(*) FROM parts GROUP BY p_partkey HAVING count(*) > 1
UNION ALL SELECT 'partsupps', coalesce(CAST(ps_partkey AS VARCHAR), 'null') || '|' || coalesce(CAST(ps_suppkey AS VARCHAR), 'null'), count(*) FROM partsupps GROUP BY ps_partkey, ps_suppkey HAVING count(*) > 1
UNION ALL SELECT 'customers', coalesce(CAST(c_custkey AS VARCHAR), 'null'), count(*) FROM customers GROUP BY c_custkey HAVING count(*) > 1
UNION ALL SELECT 'purchase_orders', coalesce(CAST(o_orderkey AS VARCHAR), 'null'), count(*) FROM purchase_orders GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL SELECT 'order_lines', coalesce(CAST(l_orderkey AS VARCHAR), 'null') || '|' || coalesce(CAST(l_linenumber AS VARCHAR), 'null'), count(*) FROM order_lines GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
