-- The stored orders rows followed by the valid delivered orders lines.
-- A line is valid when it ends in '|', splits (without that '|') into exactly
-- the table's field count, has every key field non-empty, every number and date
-- spelled strictly, and every text within its width (CHAR after losing trailing blanks).
WITH orders_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4,
         nullif(f[5], '') AS r5,
         nullif(f[6], '') AS r6,
         nullif(f[7], '') AS r7,
         nullif(f[8], '') AS r8,
         nullif(f[9], '') AS r9
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'orders.tbl'))
)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment FROM purchase_orders
UNION ALL
SELECT CASE WHEN regexp_full_match(r1, '-?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS o_orderkey,
       CASE WHEN regexp_full_match(r2, '-?[0-9]+') THEN TRY_CAST(r2 AS BIGINT) END AS o_custkey,
       rtrim(r3) AS o_orderstatus,
       CASE WHEN regexp_full_match(r4, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r4 AS DECIMAL(18,2)) END AS o_totalprice,
       CASE WHEN regexp_full_match(r5, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r5 AS DATE) END AS o_orderdate,
       rtrim(r6) AS o_orderpriority,
       rtrim(r7) AS o_clerk,
       CASE WHEN regexp_full_match(r8, '-?[0-9]+') THEN TRY_CAST(r8 AS INTEGER) END AS o_shippriority,
       r9 AS o_comment
FROM orders_fields
WHERE ends
    AND n = 9
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND r2 IS NOT NULL AND (regexp_full_match(r2, '-?[0-9]+') AND TRY_CAST(r2 AS BIGINT) IS NOT NULL)
    AND (r3 IS NULL OR length(rtrim(r3)) <= 1)
    AND (r4 IS NULL OR (regexp_full_match(r4, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r4 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r5 IS NULL OR (regexp_full_match(r5, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r5 AS DATE) IS NOT NULL))
    AND (r6 IS NULL OR length(rtrim(r6)) <= 15)
    AND (r7 IS NULL OR length(rtrim(r7)) <= 15)
    AND (r8 IS NULL OR (regexp_full_match(r8, '-?[0-9]+') AND TRY_CAST(r8 AS INTEGER) IS NOT NULL))
    AND (r9 IS NULL OR length(r9) <= 79)
