-- Every value of every measure with its column's quartiles, and its side if it is an outlier.
SELECT *,
       CASE WHEN value::DECIMAL(30, 6) < q1::DECIMAL(30, 6) - 1.5 * iqr THEN 'low'
            WHEN value::DECIMAL(30, 6) > q3::DECIMAL(30, 6) + 1.5 * iqr THEN 'high' END AS side
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER same_column AS q1, quantile_cont(value, 0.5) OVER same_column AS q2,
           quantile_cont(value, 0.75) OVER same_column AS q3, q3::DECIMAL(30, 6) - q1::DECIMAL(30, 6) AS iqr
    FROM {{measure_cells}}
    WINDOW same_column AS (PARTITION BY column_name)
)
