SELECT column_name, value AS level, n, 100 * n / (SELECT count(*) FROM base_tratada) AS pct
FROM {{level_counts}}
WHERE value IS NOT NULL AND column_name <> 'gtwr_0304_pends_fins_vl_tot_'
  AND regexp_full_match(column_name, 'case_score_x_loja|(flx|rgr|gtwr)_.*')
