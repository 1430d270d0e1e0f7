-- Text values longer than their declared width; CHAR columns lose trailing blanks first.
SELECT 'regions' AS table_name, 'r_name' AS column_name, 25 AS declared_width, count(*) FILTER (WHERE length(rtrim(r_name)) > 25) AS over_count FROM regions
UNION ALL SELECT 'regions', 'r_comment', 152, count(*) FILTER (WHERE length(r_comment) > 152) FROM regions
UNION ALL SELECT 'nations', 'n_name', 25, count(*) FILTER (WHERE length(rtrim(n_name)) > 25) FROM nations
UNION ALL SELECT 'nations', 'n_comment', 152, count(*) FILTER (WHERE length(n_comment) > 152) FROM nations
UNION ALL SELECT 'suppliers', 's_name', 25, count(*) FILTER (WHERE length(rtrim(s_name)) > 25) FROM suppliers
UNION ALL SELECT 'suppliers', 's_address', 40, count(*) FILTER (WHERE length(s_address) > 40) FROM suppliers
UNION ALL SELECT 'suppliers', 's_phone', 15, count(*) FILTER (WHERE length(rtrim(s_phone)) > 15) FROM suppliers
UNION ALL SELECT 'suppliers', 's_comment', 101, count(*) FILTER (WHERE length(s_comment) > 101) FROM suppliers
UNION ALL SELECT 'parts', 'p_name', 55, count(*) FILTER (WHERE length(p_name) > 55) FROM parts
UNION ALL SELECT 'parts', 'p_mfgr', 25, count(*) FILTER (WHERE length(rtrim(p_mfgr)) > 25) FROM parts
UNION ALL SELECT 'parts', 'p_brand', 10, count(*) FILTER (WHERE length(rtrim(p_brand)) > 10) FROM parts
UNION ALL SELECT 'parts', 'p_type', 25, count(*) FILTER (WHERE length(p_type) > 25) FROM parts
UNION ALL SELECT 'parts', 'p_container', 10, count(*) FILTER (WHERE length(rtrim(p_container)) > 10) FROM parts
UNION ALL SELECT 'parts', 'p_comment', 23, count(*) FILTER (WHERE length(p_comment) > 23) FROM parts
UNION ALL SELECT 'partsupps', 'ps_comment', 199, count(*) FILTER (WHERE length(ps_comment) > 199) FROM partsupps
UNION ALL SELECT 'customers', 'c_name', 25, count(*) FILTER (WHERE length(c_name) > 25) FROM customers
UNION ALL SELECT 'customers', 'c_address', 40, count(*) FILTER (WHERE length(c_address) > 40) FROM customers
UNION ALL SELECT 'customers', 'c_phone', 15, count(*) FILTER (WHERE length(rtrim(c_phone)) > 15) FROM customers
UNION ALL SELECT 'customers', 'c_mktsegment', 10, count(*) FILTER (WHERE length(rtrim(c_mktsegment)) > 10) FROM customers
UNION ALL SELECT 'customers', 'c_comment', 117, count(*) FILTER (WHERE length(c_comment) > 117) FROM customers
UNION ALL SELECT 'purchase_orders', 'o_orderstatus', 1, count(*) FILTER (WHERE length(rtrim(o_orderstatus)) > 1) FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'o_orderpriority', 15, count(*) FILTER (WHERE length(rtrim(o_orderpriority)) > 15) FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'o_clerk', 15, count(*) FILTER (WHERE length(rtrim(o_clerk)) > 15) FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'o_comment', 79, count(*) FILTER (WHERE length(o_comment) > 79) FROM purchase_orders
UNION ALL SELECT 'order_lines', 'l_returnflag', 1, count(*) FILTER (WHERE length(rtrim(l_returnflag)) > 1) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_linestatus', 1, count(*) FILTER (WHERE length(rtrim(l_linestatus)) > 1) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_shipinstruct', 25, count(*) FILTER (WHERE length(rtrim(l_shipinstruct)) > 25) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_shipmode', 10, count(*) FILTER (WHERE length(rtrim(l_shipmode)) > 10) FROM order_lines
UNION ALL SELECT 'order_lines', 'l_comment', 44, count(*) FILTER (WHERE length(l_comment) > 44) FROM order_lines
