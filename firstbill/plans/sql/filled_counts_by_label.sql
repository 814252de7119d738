SELECT column_name, count(value) FILTER (label = 0) AS filled_payers,
       count(value) FILTER (label = 1) AS filled_defaulters,
       (filled_payers = 0) <> (filled_defaulters = 0) AS one_class_only
FROM {{raw_cells}}
WHERE column_name NOT IN ('linha', 'flg_naopagou')
GROUP BY column_name
