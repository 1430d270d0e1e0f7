-- Lines, valid lines and invalid lines of every delivered file.
SELECT file_name, table_name, count(*) AS lines,
       count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid) AS invalid_lines
FROM flags GROUP BY file_name, table_name
