SELECT flg_naopagou, count(*) AS n, (SELECT count(*) FROM base_tratada) AS table_rows,
       (SELECT count(*) FROM {{column_types}})::INT AS table_columns,
       count(*) / sum(count(*)) OVER () AS share
FROM base_tratada
GROUP BY flg_naopagou
