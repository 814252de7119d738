SELECT linha,
       CASE case_score_x_loja WHEN 'F' THEN 1 WHEN 'E' THEN 1 WHEN 'D-' THEN 1.5 WHEN 'D' THEN 2 WHEN 'C' THEN 3
           WHEN 'B-' THEN 3.5 WHEN 'B' THEN 4 WHEN 'A' THEN 5 END::DOUBLE AS enc_case_score_x_loja,
       list_position(['SEGUIR - P', 'SEGUIR - A', 'SEGUIR-ALM'], flx_acsp_verificacao_end)::DOUBLE
           AS enc_flx_acsp_verificacao_end,
       list_position(['SEGUIR - P', 'SEGUIR - A'], flx_anatel)::DOUBLE AS enc_flx_anatel,
       list_position(['MISSING', 'PARAR - R', 'SEGUIR - P', 'SEGUIR - A', 'SEGUIR-ALM'], flx_boavistanet)::DOUBLE
           AS enc_flx_boavistanet,
       list_position(['MISSING', 'SEGUIR - F', 'SEGUIR - P', 'SEGUIR - A'], flx_irpf)::DOUBLE AS enc_flx_irpf,
       CASE flx_principal WHEN 'MISSING' THEN 1 WHEN 'R' THEN 2 WHEN 'P' THEN 3 WHEN 'M' THEN 3 WHEN 'A' THEN 5
           END::DOUBLE AS enc_flx_principal,
       list_position(['MISSING', 'PARAR - R', 'SEGUIR - F', 'SEGUIR - P', 'SEGUIR - A'], flx_receita_federal_pf)::DOUBLE
           AS enc_flx_receita_federal_pf,
       list_position(['PARAR - R', 'SEGUIR - P', 'SEGUIR - A'], flx_restricao_interna)::DOUBLE
           AS enc_flx_restricao_interna,
       CASE escolaridade WHEN 'Até 1º grau completo' THEN 1 WHEN 'Até 2º grau completo' THEN 2
           WHEN 'Superior (Incompleto)' THEN 3 WHEN 'Outros' THEN 3 WHEN 'Superior (Completo)' THEN 4
           END::DOUBLE AS enc_escolaridade
FROM {{fill_categories}}
JOIN (SELECT linha, escolaridade FROM base_tratada) USING (linha)
