WITH cells AS (
    SELECT column_name, x::BIGINT AS x
    FROM (SELECT tempoempregado, tempomoradiaanos FROM base_tratada) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
), shapes AS (
    SELECT column_name, count(*) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           least(50, CASE WHEN hi = lo THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                          ELSE ceil((hi - lo) * cbrt(n) / (2 * iqr)) END)::BIGINT AS k
    FROM cells
    GROUP BY column_name
), bins AS (
    SELECT *, unnest(range(k))::INT AS bin_no FROM shapes
)
SELECT b.column_name, bin_no, lo + bin_no * (hi - lo) / k AS bin_low, lo + (bin_no + 1) * (hi - lo) / k AS bin_high,
       count(*) FILTER (bin_no = CASE WHEN x = hi THEN k - 1 ELSE (x - lo) * k // (hi - lo) END) AS n_values
FROM bins b
JOIN cells c ON c.column_name = b.column_name
GROUP BY ALL
