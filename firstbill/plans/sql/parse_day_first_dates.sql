WITH cells AS (
    SELECT linha, column_name,
           CASE WHEN column_name IN ('datacadastro', 'datainicioatraso') THEN cell[:6] || '20' || cell[7:]
                ELSE cell END
           || CASE WHEN column_name = 'log_dh_inicio' THEN '' ELSE ' 00:00:00.000' END AS written
    FROM base_tratada UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        datacadastro, datainicioatraso, dataadmissaoprofissao, prop_data_nascimento_titular, log_dh_inicio
    ))
), parsed AS (
    SELECT *, CASE WHEN strftime(guess, '%d/%m/%Y %H:%M:%S.%g') = written AND year(guess) > 0 THEN guess END AS moment
    FROM (SELECT *, try_strptime(written, '%d/%m/%Y %H:%M:%S.%g') AS guess FROM cells)
)
SELECT linha,
       (max(moment) FILTER (column_name = 'datacadastro'))::DATE AS datacadastro,
       (max(moment) FILTER (column_name = 'datainicioatraso'))::DATE AS datainicioatraso,
       (max(moment) FILTER (column_name = 'dataadmissaoprofissao'))::DATE AS dataadmissaoprofissao,
       (max(moment) FILTER (column_name = 'prop_data_nascimento_titular'))::DATE AS prop_data_nascimento_titular,
       max(moment) FILTER (column_name = 'log_dh_inicio') AS log_dh_inicio,
       (count(written) - count(moment))::INT AS n_malformed
FROM parsed
GROUP BY linha
