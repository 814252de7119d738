-- Every value of every measure as a finite number or null.
SELECT row_key, label, column_name, CASE WHEN isfinite(cell) THEN cell END AS value
FROM (SELECT linha AS row_key, flg_naopagou AS label, try_cast(COLUMNS(*) AS DOUBLE) FROM {{parsed_amounts}})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key, label))))
JOIN {{column_types}} USING (column_name)
WHERE is_measure
