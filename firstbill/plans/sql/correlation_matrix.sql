WITH cells AS (
    SELECT row_key, column_name, CASE WHEN isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS x
    FROM {{raw_cells}}
    WHERE data_type <> 'string' AND column_name <> 'linha'
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS r
FROM cells a
JOIN cells b ON a.row_key = b.row_key AND a.column_name > b.column_name
GROUP BY a.column_name, b.column_name
