SELECT linha,
       coalesce(gtwr_0182_qtde_scpc_tot_psgs, (
           SELECT gtwr_0182_qtde_scpc_tot_psgs AS level FROM base_tratada WHERE level IS NOT NULL
           GROUP BY level ORDER BY count(*) DESC, level LIMIT 1
       )) AS gtwr_0182_qtde_scpc_tot_psgs,
       coalesce(case_score_x_loja, (
           SELECT case_score_x_loja AS level FROM base_tratada WHERE level IS NOT NULL
           GROUP BY level ORDER BY count(*) DESC, level LIMIT 1
       )) AS case_score_x_loja,
       coalesce(flx_restricao_interna, (
           SELECT flx_restricao_interna AS level FROM base_tratada WHERE level IS NOT NULL
           GROUP BY level ORDER BY count(*) DESC, level LIMIT 1
       )) AS flx_restricao_interna,
       coalesce(gtwr_0001_situacao_cadastral, (
           SELECT gtwr_0001_situacao_cadastral AS level FROM base_tratada WHERE level IS NOT NULL
           GROUP BY level ORDER BY count(*) DESC, level LIMIT 1
       )) AS gtwr_0001_situacao_cadastral
FROM base_tratada
