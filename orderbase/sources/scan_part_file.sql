-- Typed part rows of the valid lines of the delivered part files.
-- A line is valid when it ends in '|', splits (without that '|') into exactly
-- the table's field count, has every key field non-empty, every number and date
-- spelled strictly, and every text within its width (CHAR after losing trailing blanks).
WITH part_fields AS (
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
)
SELECT CASE WHEN regexp_full_match(r1, '-?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS p_partkey,
       r2 AS p_name,
       rtrim(r3) AS p_mfgr,
       rtrim(r4) AS p_brand,
       r5 AS p_type,
       CASE WHEN regexp_full_match(r6, '-?[0-9]+') THEN TRY_CAST(r6 AS INTEGER) END AS p_size,
       rtrim(r7) AS p_container,
       CASE WHEN regexp_full_match(r8, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(r8 AS DECIMAL(18,2)) END AS p_retailprice,
       r9 AS p_comment
FROM part_fields
WHERE ends
    AND n = 9
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(r2) <= 55)
    AND (r3 IS NULL OR length(rtrim(r3)) <= 25)
    AND (r4 IS NULL OR length(rtrim(r4)) <= 10)
    AND (r5 IS NULL OR length(r5) <= 25)
    AND (r6 IS NULL OR (regexp_full_match(r6, '-?[0-9]+') AND TRY_CAST(r6 AS INTEGER) IS NOT NULL))
    AND (r7 IS NULL OR length(rtrim(r7)) <= 10)
    AND (r8 IS NULL OR (regexp_full_match(r8, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(r8 AS DECIMAL(18,2)) IS NOT NULL))
    AND (r9 IS NULL OR length(r9) <= 23)
