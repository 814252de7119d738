SELECT linha, flg_naopagou, (ntile(5) OVER (PARTITION BY flg_naopagou ORDER BY linha) - 1)::INT AS fold
FROM base_tratada
