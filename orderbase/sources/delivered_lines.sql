-- Every line of the eight tables' files with its table and whether it is valid.  Statements over these follow.
-- A line is valid when it ends in '|', splits (without that '|') into exactly
-- the table's field count, has every key field non-empty, every number and date
-- spelled strictly, and every text within its width (CHAR after losing trailing blanks).
WITH region_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'region.tbl'))
),
nation_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'nation.tbl'))
),
supplier_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4,
         nullif(f[5], '') AS r5,
         nullif(f[6], '') AS r6,
         nullif(f[7], '') AS r7
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'supplier.tbl'))
),
part_fields AS (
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
        FROM tbl_lines WHERE starts_with(file_name, 'part.tbl'))
),
partsupp_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4,
         nullif(f[5], '') AS r5
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'partsupp.tbl'))
),
customer_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4,
         nullif(f[5], '') AS r5,
         nullif(f[6], '') AS r6,
         nullif(f[7], '') AS r7,
         nullif(f[8], '') AS r8
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'customer.tbl'))
),
orders_fields AS (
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
),
lineitem_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4,
         nullif(f[5], '') AS r5,
         nullif(f[6], '') AS r6,
         nullif(f[7], '') AS r7,
         nullif(f[8], '') AS r8,
         nullif(f[9], '') AS r9,
         nullif(f[10], '') AS r10,
         nullif(f[11], '') AS r11,
         nullif(f[12], '') AS r12,
         nullif(f[13], '') AS r13,
         nullif(f[14], '') AS r14,
         nullif(f[15], '') AS r15,
         nullif(f[16], '') AS r16
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'lineitem.tbl'))
),
region_flags AS (
  SELECT file_name, 'region' AS table_name, coalesce(
    ends
    AND n = 3
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(rtrim(r2)) <= 25)
    AND (r3 IS NULL OR length(r3) <= 152), false) AS valid
  FROM region_fields
),
nation_flags AS (
  SELECT file_name, 'nation' AS table_name, coalesce(
    ends
    AND n = 4
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(rtrim(r2)) <= 25)
    AND r3 IS NOT NULL AND (regexp_full_match(r3, '-?[0-9]+') AND TRY_CAST(r3 AS BIGINT) IS NOT NULL)
    AND (r4 IS NULL OR length(r4) <= 152), false) AS valid
  FROM nation_fields
),
supplier_flags AS (
  SELECT file_name, 'supplier' AS table_name, coalesce(
    ends
    AND n = 7
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(rtrim(r2)) <= 25)
    AND (r3 IS NULL OR length(r3) <= 40)
    AND r4 IS NOT NULL AND (regexp_full_match(r4, '-?[0-9]+') AND TRY_CAST(r4 AS BIGINT) IS NOT NULL)
    AND (r5 IS NULL OR length(rtrim(r5)) <= 15)
    AND (r6 IS NULL OR (regexp_full_match(r6, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r6 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r7 IS NULL OR length(r7) <= 101), false) AS valid
  FROM supplier_fields
),
part_flags AS (
  SELECT file_name, 'part' AS table_name, coalesce(
    ends
    AND n = 9
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(r2) <= 55)
    AND (r3 IS NULL OR length(rtrim(r3)) <= 25)
    AND (r4 IS NULL OR length(rtrim(r4)) <= 10)
    AND (r5 IS NULL OR length(r5) <= 25)
    AND (r6 IS NULL OR (regexp_full_match(r6, '-?[0-9]+') AND TRY_CAST(r6 AS INTEGER) IS NOT NULL))
    AND (r7 IS NULL OR length(rtrim(r7)) <= 10)
    AND (r8 IS NULL OR (regexp_full_match(r8, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r8 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r9 IS NULL OR length(r9) <= 23), false) AS valid
  FROM part_fields
),
partsupp_flags AS (
  SELECT file_name, 'partsupp' AS table_name, coalesce(
    ends
    AND n = 5
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND r2 IS NOT NULL AND (regexp_full_match(r2, '-?[0-9]+') AND TRY_CAST(r2 AS BIGINT) IS NOT NULL)
    AND (r3 IS NULL OR (regexp_full_match(r3, '-?[0-9]+') AND TRY_CAST(r3 AS INTEGER) IS NOT NULL))
    AND (r4 IS NULL OR (regexp_full_match(r4, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r4 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r5 IS NULL OR length(r5) <= 199), false) AS valid
  FROM partsupp_fields
),
customer_flags AS (
  SELECT file_name, 'customer' AS table_name, coalesce(
    ends
    AND n = 8
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(r2) <= 25)
    AND (r3 IS NULL OR length(r3) <= 40)
    AND r4 IS NOT NULL AND (regexp_full_match(r4, '-?[0-9]+') AND TRY_CAST(r4 AS BIGINT) IS NOT NULL)
    AND (r5 IS NULL OR length(rtrim(r5)) <= 15)
    AND (r6 IS NULL OR (regexp_full_match(r6, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r6 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r7 IS NULL OR length(rtrim(r7)) <= 10)
    AND (r8 IS NULL OR length(r8) <= 117), false) AS valid
  FROM customer_fields
),
orders_flags AS (
  SELECT file_name, 'orders' AS table_name, coalesce(
    ends
    AND n = 9
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND r2 IS NOT NULL AND (regexp_full_match(r2, '-?[0-9]+') AND TRY_CAST(r2 AS BIGINT) IS NOT NULL)
    AND (r3 IS NULL OR length(rtrim(r3)) <= 1)
    AND (r4 IS NULL OR (regexp_full_match(r4, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r4 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r5 IS NULL OR (regexp_full_match(r5, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r5 AS DATE) IS NOT NULL))
    AND (r6 IS NULL OR length(rtrim(r6)) <= 15)
    AND (r7 IS NULL OR length(rtrim(r7)) <= 15)
    AND (r8 IS NULL OR (regexp_full_match(r8, '-?[0-9]+') AND TRY_CAST(r8 AS INTEGER) IS NOT NULL))
    AND (r9 IS NULL OR length(r9) <= 79), false) AS valid
  FROM orders_fields
),
lineitem_flags AS (
  SELECT file_name, 'lineitem' AS table_name, coalesce(
    ends
    AND n = 16
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND r2 IS NOT NULL AND (regexp_full_match(r2, '-?[0-9]+') AND TRY_CAST(r2 AS BIGINT) IS NOT NULL)
    AND r3 IS NOT NULL AND (regexp_full_match(r3, '-?[0-9]+') AND TRY_CAST(r3 AS BIGINT) IS NOT NULL)
    AND r4 IS NOT NULL AND (regexp_full_match(r4, '-?[0-9]+') AND TRY_CAST(r4 AS INTEGER) IS NOT NULL)
    AND (r5 IS NULL OR (regexp_full_match(r5, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r5 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r6 IS NULL OR (regexp_full_match(r6, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r6 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r7 IS NULL OR (regexp_full_match(r7, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r7 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r8 IS NULL OR (regexp_full_match(r8, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r8 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r9 IS NULL OR length(rtrim(r9)) <= 1)
    AND (r10 IS NULL OR length(rtrim(r10)) <= 1)
    AND (r11 IS NULL OR (regexp_full_match(r11, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r11 AS DATE) IS NOT NULL))
    AND (r12 IS NULL OR (regexp_full_match(r12, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r12 AS DATE) IS NOT NULL))
    AND (r13 IS NULL OR (regexp_full_match(r13, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r13 AS DATE) IS NOT NULL))
    AND (r14 IS NULL OR length(rtrim(r14)) <= 25)
    AND (r15 IS NULL OR length(rtrim(r15)) <= 10)
    AND (r16 IS NULL OR length(r16) <= 44), false) AS valid
  FROM lineitem_fields
),
flags AS (
  SELECT * FROM region_flags
  UNION ALL SELECT * FROM nation_flags
  UNION ALL SELECT * FROM supplier_flags
  UNION ALL SELECT * FROM part_flags
  UNION ALL SELECT * FROM partsupp_flags
  UNION ALL SELECT * FROM customer_flags
  UNION ALL SELECT * FROM orders_flags
  UNION ALL SELECT * FROM lineitem_flags
)
, tables(table_name) AS (VALUES ('region'), ('nation'), ('supplier'), ('part'), ('partsupp'), ('customer'), ('orders'), ('lineitem'))
