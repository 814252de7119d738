SELECT column_name, 'quantitative' AS role, count(value) AS n_filled, count(*) - count(value) AS n_null,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, max(value) AS maximum
FROM {{measure_cells}}
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'qualitative' AS role,
       coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_filled,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM {{level_counts}}
WHERE NOT is_measure AND column_name <> 'linha'
GROUP BY column_name
