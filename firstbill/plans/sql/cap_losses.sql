WITH tested AS (
    SELECT flg_naopagou, tempoempregado <= 40 AS employed, tempomoradiaanos < 50 AS resident,
           coalesce(prop_valor_renda_bruta, avg(prop_valor_renda_bruta) FILTER (employed AND resident) OVER ())
               <= 10000 AS income
    FROM {{parsed_amounts}}
), steps AS (
    SELECT 1 AS step_no, flg_naopagou, true AS enters, employed AS passes FROM tested
    UNION ALL SELECT 2, flg_naopagou, employed, resident FROM tested
    UNION ALL SELECT 3, flg_naopagou, employed AND resident, income FROM tested
)
SELECT step_no, flg_naopagou, count(*) FILTER (enters) AS n_in, count(*) FILTER (enters AND passes IS NULL) AS n_null,
       count(*) FILTER (enters AND NOT passes) AS n_over, count(*) FILTER (enters AND passes) AS n_out
FROM steps
GROUP BY ALL
