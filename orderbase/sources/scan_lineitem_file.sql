-- Typed lineitem rows of the valid lines of the delivered lineitem files.
-- A line is valid when it ends in '|', splits (without that '|') into exactly
-- the table's field count, has every key field non-empty, every number and date
-- spelled strictly, and every text within its width (CHAR after losing trailing blanks).
WITH lineitem_fields AS (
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
)
SELECT CASE WHEN regexp_full_match(r1, '-?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS l_orderkey,
       CASE WHEN regexp_full_match(r2, '-?[0-9]+') THEN TRY_CAST(r2 AS BIGINT) END AS l_partkey,
       CASE WHEN regexp_full_match(r3, '-?[0-9]+') THEN TRY_CAST(r3 AS BIGINT) END AS l_suppkey,
       CASE WHEN regexp_full_match(r4, '-?[0-9]+') THEN TRY_CAST(r4 AS INTEGER) END AS l_linenumber,
       CASE WHEN regexp_full_match(r5, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r5 AS DECIMAL(18,2)) END AS l_quantity,
       CASE WHEN regexp_full_match(r6, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r6 AS DECIMAL(18,2)) END AS l_extendedprice,
       CASE WHEN regexp_full_match(r7, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r7 AS DECIMAL(18,2)) END AS l_discount,
       CASE WHEN regexp_full_match(r8, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r8 AS DECIMAL(18,2)) END AS l_tax,
       rtrim(r9) AS l_returnflag,
       rtrim(r10) AS l_linestatus,
       CASE WHEN regexp_full_match(r11, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r11 AS DATE) END AS l_shipdate,
       CASE WHEN regexp_full_match(r12, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r12 AS DATE) END AS l_commitdate,
       CASE WHEN regexp_full_match(r13, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r13 AS DATE) END AS l_receiptdate,
       rtrim(r14) AS l_shipinstruct,
       rtrim(r15) AS l_shipmode,
       r16 AS l_comment
FROM lineitem_fields
WHERE ends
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
    AND (r16 IS NULL OR length(r16) <= 44)
