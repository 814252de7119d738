SELECT column_name, value AS mode_value, n
FROM {{level_counts}}
WHERE data_type IN ('string', 'int')
QUALIFY value IS NOT NULL
    AND n = max(n) FILTER (value IS NOT NULL) OVER (PARTITION BY column_name)
    AND bool_or(value IS NULL) OVER (PARTITION BY column_name)
