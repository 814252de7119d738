WITH dictionary AS {{feature_dictionary}}
SELECT c.linha, r.flg_naopagou, (SELECT count(*) FROM dictionary)::INT AS width,
       list(d.feature_no ORDER BY d.feature_no) AS feature_nos,
       list(c.value ORDER BY d.feature_no) AS feature_values
FROM {{feature_cells}} c
JOIN dictionary d ON d.column_name = c.column_name AND d.level IS NOT DISTINCT FROM c.level
JOIN base_tratada r ON r.linha = c.linha
WHERE c.value <> 0
GROUP BY c.linha, r.flg_naopagou
