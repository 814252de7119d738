SELECT linha, p.prop_valor_renda_bruta, p.gtwr_0304_pends_fins_vl_tot_,
       (r.prop_valor_renda_bruta IS NOT NULL AND p.prop_valor_renda_bruta IS NULL)::INT
       + (r.gtwr_0304_pends_fins_vl_tot_ IS NOT NULL AND p.gtwr_0304_pends_fins_vl_tot_ IS NULL)::INT AS n_malformed
FROM {{parsed_amounts}} p
JOIN base_tratada r USING (linha)
