-- One row per cleaned customer and numeric feature, and per indicator that is on.
SELECT linha, column_name, NULL::VARCHAR AS level, value
FROM {{numeric_features}} UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE linha)))
UNION ALL
SELECT linha, column_name, level, 1
FROM (
    SELECT linha, sexo, estadocivil, moradia, ocupacao, possuiveiculo, cep3,
           COLUMNS('^(flx|rgr|gtwr_00|gtwr_0182_existe|nome_igual)')
    FROM {{clean_features}}
) UNPIVOT (level FOR column_name IN (COLUMNS(* EXCLUDE linha)))
