-- Typed nation rows of the valid lines of the delivered nation files.
-- A line is valid when it ends in '|', splits (without that '|') into exactly
-- the table's field count, has every key field non-empty, every number and date
-- spelled strictly, and every text within its width (CHAR after losing trailing blanks).
WITH nation_fields AS (
  SELECT file_name, line_number, line, ends_with(line, '|') AS ends, len(f) AS n,
         nullif(f[1], '') AS r1,
         nullif(f[2], '') AS r2,
         nullif(f[3], '') AS r3,
         nullif(f[4], '') AS r4
  FROM (SELECT file_name, line_number, line,
               str_split(left(line, length(line) - 1), '|') AS f
        FROM tbl_lines WHERE starts_with(file_name, 'nation.tbl'))
)
SELECT CASE WHEN regexp_full_match(r1, '-?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS n_nationkey,
       rtrim(r2) AS n_name,
       CASE WHEN regexp_full_match(r3, '-?[0-9]+') THEN TRY_CAST(r3 AS BIGINT) END AS n_regionkey,
       r4 AS n_comment
FROM nation_fields
WHERE ends
    AND n = 4
    AND r1 IS NOT NULL AND (regexp_full_match(r1, '-?[0-9]+') AND TRY_CAST(r1 AS BIGINT) IS NOT NULL)
    AND (r2 IS NULL OR length(rtrim(r2)) <= 25)
    AND r3 IS NOT NULL AND (regexp_full_match(r3, '-?[0-9]+') AND TRY_CAST(r3 AS BIGINT) IS NOT NULL)
    AND (r4 IS NULL OR length(r4) <= 152)
