SELECT linha,
       if(gtwr_0182_qtde_scpc_cred_cartao_credito >= 1, 'SIM', 'NAO') AS teve_reg_cartao_credito,
       if(gtwr_0182_qtde_scpc_cred_direto >= 1, 'SIM', 'NAO') AS teve_reg_credito_direto,
       if(gtwr_0182_qtde_scpc_cred_pessoal >= 1, 'SIM', 'NAO') AS teve_reg_credito_pessoal,
       if(gtwr_0182_qtde_scpc_outros >= 1, 'SIM', 'NAO') AS teve_reg_outros,
       if(nome_igual_receita = 0, 'NAO', 'SIM') AS nome_igual_receita,
       if(nome_igual_boavista = 0, 'NAO', 'SIM') AS nome_igual_boavista
FROM base_tratada
