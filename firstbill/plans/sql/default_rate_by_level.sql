SELECT column_name, coalesce(cell, 'MISSING') AS level, count(*) AS n_rows,
       count(*) FILTER (flg_naopagou = 1) AS n_defaulters, n_defaulters / n_rows AS default_rate
FROM (
    SELECT flg_naopagou, faixa_renda_bruta::VARCHAR AS faixa_renda_bruta, case_score_x_loja, COLUMNS('^teve_reg_'),
           sexo, estadocivil, moradia, ocupacao, possuiveiculo, cep3,
           COLUMNS('^(flx|rgr|gtwr_00|gtwr_0182_existe|nome_igual)')
    FROM {{clean_features}}
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE flg_naopagou)))
GROUP BY column_name, level
