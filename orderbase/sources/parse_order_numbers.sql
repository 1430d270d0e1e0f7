-- The first (order key) and fourth (total price) '|'-separated fields of every
-- orders line that has at least four fields, as delivered, and their values:
-- a key is an optional '-' and digits inside the 64-bit range, a price an
-- optional '-', digits and at most two decimal places inside decimal(18,2).
-- Nothing is trimmed; anything else, the empty field included, is NULL.
SELECT file_name, line_number,
       f[1] AS raw_key,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_key,
       f[4] AS raw_price,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(f[4] AS DECIMAL(18,2)) END AS total_price
FROM (SELECT file_name, line_number, str_split(line, '|') AS f
      FROM tbl_lines WHERE starts_with(file_name, 'orders.tbl'))
WHERE len(f) >= 4
