-- Every value of the analysis table as text, with NaN as null.
SELECT row_key, label, column_name, data_type, is_measure,
       CASE WHEN data_type = 'double' AND cell IN ('nan', '-nan') THEN NULL ELSE cell END AS value
FROM (SELECT linha AS row_key, flg_naopagou AS label, COLUMNS(*)::VARCHAR FROM base_tratada)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key, label))))
JOIN {{column_types}} USING (column_name)
