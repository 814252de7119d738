SELECT r.linha, r.flg_naopagou, r.tempoempregado, r.tempomoradiaanos, r.num_dependentes, r.num_filhos, r.limite,
       n.score_bv, n.prop_valor_renda_bruta, n.faixa_renda_bruta, n.gtwr_0182_qtde_scpc_tot_psgs,
       o.* EXCLUDE linha, r.sexo, r.estadocivil, r.moradia, r.ocupacao, r.possuiveiculo,
       c.* EXCLUDE linha, n.cep3, f.* EXCLUDE linha
FROM base_tratada r
JOIN {{clean_numbers}} n ON n.linha = r.linha
JOIN {{ordinal_codes}} o ON o.linha = r.linha
JOIN {{fill_categories}} c ON c.linha = r.linha
JOIN {{bureau_flags}} f ON f.linha = r.linha
