-- Rows per column and value, null included.
SELECT column_name, data_type, is_measure, value, count(*) AS n
FROM {{raw_cells}}
GROUP BY ALL
