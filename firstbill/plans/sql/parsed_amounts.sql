-- The analysis table with its two amounts as numbers.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(prop_valor_renda_bruta, ' *-?[0-9]+([,.][0-9]+)? *')
         THEN try_cast(replace(prop_valor_renda_bruta, ',', '.') AS DOUBLE) END AS prop_valor_renda_bruta,
    CASE WHEN regexp_full_match(gtwr_0304_pends_fins_vl_tot_, ' *-?[0-9]+([,.][0-9]+)? *')
         THEN try_cast(replace(gtwr_0304_pends_fins_vl_tot_, ',', '.') AS DOUBLE) END AS gtwr_0304_pends_fins_vl_tot_
)
FROM base_tratada
