SELECT column_name, min(x) AS minimum, max(x) AS maximum,
       coalesce(bool_and(isfinite(x) AND x = floor(x)), false) AS all_whole,
       CASE WHEN NOT all_whole THEN 'unchanged'
            WHEN minimum >= -128 AND maximum <= 127 THEN 'tinyint'
            WHEN minimum >= -32768 AND maximum <= 32767 THEN 'smallint'
            WHEN minimum >= -pow(2, 31) AND maximum < pow(2, 31) THEN 'int'
            WHEN minimum >= -pow(2, 63) AND maximum < pow(2, 63) THEN 'bigint'
            ELSE 'unchanged' END AS new_type
FROM (SELECT *, try_cast(value AS DOUBLE) AS x FROM {{level_counts}})
WHERE data_type <> 'string' AND column_name <> 'linha'
GROUP BY column_name
