SELECT column_name, data_type, n AS n_missing
FROM {{level_counts}}
WHERE value IS NULL
