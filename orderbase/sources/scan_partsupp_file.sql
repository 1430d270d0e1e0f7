-- Typed partsupp rows of the valid lines of the delivered partsupp files.
-- A line is valid when it ends in '|', splits (without that '|') into exactly
-- the table's field count, has every key field non-empty, every number and date
-- spelled strictly, and every text within its width (CHAR after losing trailing blanks).
WITH partsupp_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4,
         nullif(f[5], '') AS r5
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'partsupp.tbl'))
)
SELECT CASE WHEN regexp_full_match(r1, '-?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS ps_partkey,
       CASE WHEN regexp_full_match(r2, '-?[0-9]+') THEN TRY_CAST(r2 AS BIGINT) END AS ps_suppkey,
       CASE WHEN regexp_full_match(r3, '-?[0-9]+') THEN TRY_CAST(r3 AS INTEGER) END AS ps_availqty,
       CASE WHEN regexp_full_match(r4, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r4 AS DECIMAL(18,2)) END AS ps_supplycost,
       r5 AS ps_comment
FROM partsupp_fields
WHERE ends
    AND n = 5
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND r2 IS NOT NULL AND (regexp_full_match(r2, '-?[0-9]+') AND TRY_CAST(r2 AS BIGINT) IS NOT NULL)
    AND (r3 IS NULL OR (regexp_full_match(r3, '-?[0-9]+') AND TRY_CAST(r3 AS INTEGER) IS NOT NULL))
    AND (r4 IS NULL OR (regexp_full_match(r4, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r4 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r5 IS NULL OR length(r5) <= 199)
