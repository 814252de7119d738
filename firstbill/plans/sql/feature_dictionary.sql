SELECT (row_number() OVER (ORDER BY level IS NOT NULL, column_name, level) - 1)::INT AS feature_no,
       column_name, level, count(*) FILTER (value <> 0) AS n_nonzero
FROM {{feature_cells}}
GROUP BY column_name, level
