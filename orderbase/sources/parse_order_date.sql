-- The fifth '|'-separated field of every orders line that has at least five
-- fields, as delivered, and the date it names: only exact YYYY-MM-DD text for a
-- real calendar day parses; anything else, the empty field included, is NULL.
SELECT file_name, line_number, f[5] AS raw,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(f[5] AS DATE) END AS order_date
FROM (SELECT file_name, line_number, str_split(line, '|') AS f
      FROM tbl_lines WHERE starts_with(file_name, 'orders.tbl'))
WHERE len(f) >= 5
