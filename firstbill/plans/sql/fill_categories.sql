SELECT linha,
       coalesce(case_score_x_loja, 'A') AS case_score_x_loja,
       coalesce(flx_acsp_verificacao_end, 'SEGUIR - A') AS flx_acsp_verificacao_end,
       coalesce(flx_anatel, 'SEGUIR - A') AS flx_anatel,
       coalesce(nullif(trim(flx_boavistanet, ' ' || chr(9) || chr(10) || chr(13)), ''), 'MISSING') AS flx_boavistanet,
       coalesce(flx_irpf, 'MISSING') AS flx_irpf,
       coalesce(flx_principal, 'MISSING') AS flx_principal,
       coalesce(flx_receita_federal_pf, 'MISSING') AS flx_receita_federal_pf,
       coalesce(flx_restricao_interna, 'SEGUIR - A') AS flx_restricao_interna,
       coalesce(gtwr_0001_situacao_cadastral, 'REGULAR') AS gtwr_0001_situacao_cadastral,
       coalesce(gtwr_0021_situacao_declaracao, 'MISSING') AS gtwr_0021_situacao_declaracao,
       coalesce(gtwr_0021_tem_debs, 'MISSING') AS gtwr_0021_tem_debs,
       coalesce(gtwr_0021_tem_restituicao, 'MISSING') AS gtwr_0021_tem_restituicao,
       coalesce(gtwr_0182_existe_ndac_docs_solics, 'MISSING') AS gtwr_0182_existe_ndac_docs_solics,
       coalesce(rgr_acsp_cadastro_localiz, 'MISSING') AS rgr_acsp_cadastro_localiz,
       coalesce(rgr_acsp_cep_confere, 'MISSING') AS rgr_acsp_cep_confere,
       coalesce(rgr_acsp_cpf_tem_restricao, 'MISSING') AS rgr_acsp_cpf_tem_restricao,
       coalesce(rgr_acsp_dt_nasc_confere, 'MISSING') AS rgr_acsp_dt_nasc_confere,
       coalesce(rgr_acsp_nome_mae_existe, 'MISSING') AS rgr_acsp_nome_mae_existe,
       coalesce(rgr_anatel_prof_nulo, 'MISSING') AS rgr_anatel_prof_nulo,
       coalesce(rgr_irpf_nao_declarado, 'MISSING') AS rgr_irpf_nao_declarado,
       coalesce(rgr_irpf_renda_maior_que_piso, 'MISSING') AS rgr_irpf_renda_maior_que_piso,
       coalesce(rgr_nat_ocup_sem_tel_prof, 'MISSING') AS rgr_nat_ocup_sem_tel_prof,
       coalesce(rgr_rfpf_nome_confere, 'MISSING') AS rgr_rfpf_nome_confere,
       coalesce(rgr_ri_ddd_cli_igual_uf_res, 'MISSING') AS rgr_ri_ddd_cli_igual_uf_res,
       coalesce(rgr_thsystem_cep_confere, 'MISSING') AS rgr_thsystem_cep_confere
FROM base_tratada
