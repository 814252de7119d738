WITH tenured AS (
    SELECT * REPLACE (coalesce(prop_valor_renda_bruta, avg(prop_valor_renda_bruta) OVER ()) AS prop_valor_renda_bruta,
                      CASE WHEN isfinite(score_bv) THEN score_bv END AS score_bv)
    FROM {{parsed_amounts}}
    WHERE tempoempregado <= 40 AND tempomoradiaanos < 50
)
SELECT linha, prop_valor_renda_bruta,
       CASE WHEN prop_valor_renda_bruta < 1199.99 THEN 0 WHEN prop_valor_renda_bruta < 1999.99 THEN 1 ELSE 2 END
           AS faixa_renda_bruta,
       coalesce(score_bv, avg(score_bv) OVER ()) AS score_bv,
       coalesce(gtwr_0182_qtde_scpc_tot_psgs, 0) AS gtwr_0182_qtde_scpc_tot_psgs,
       CASE WHEN prop_cep_residencial >= 0 THEN left(printf('%08d', prop_cep_residencial), 4) END AS cep3
FROM tenured
WHERE prop_valor_renda_bruta <= 10000
