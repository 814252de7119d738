SELECT column_name, label AS flg_naopagou, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.98) AS p98, quantile_cont(value, 0.99) AS p99, max(value) AS maximum
FROM {{measure_cells}}
GROUP BY ALL
