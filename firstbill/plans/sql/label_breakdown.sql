SELECT condition_name, count(*) FILTER (met AND flg_naopagou = 0) AS n_payers,
       count(*) FILTER (met AND flg_naopagou = 1) AS n_defaulters
FROM (
    SELECT flg_naopagou, tempoempregado > 40 AS employed_over_40, tempomoradiaanos > 50 AS resident_over_50,
           prop_valor_renda_bruta > 5000 AS income_over_5000, prop_valor_renda_bruta > 10000 AS income_over_10000,
           escolaridade = 'Outros' AS education_other, COLUMNS('qtde') > 0
    FROM {{parsed_amounts}}
) UNPIVOT INCLUDE NULLS (met FOR condition_name IN (COLUMNS(* EXCLUDE flg_naopagou)))
GROUP BY condition_name
