WITH routes AS {{store_routes}}
SELECT hour_start, count(*) AS n_received,
       count(*) FILTER (nomepolitica = 'CARTAO_P1') AS n_in_policy,
       count(*) FILTER (is_first) AS n_applicants,
       count(*) FILTER (is_first AND codigoloja IN (SELECT codigoloja FROM routes WHERE filial IS NOT NULL))
           AS n_with_branch,
       count(*) FILTER (is_first AND codigoloja IN (SELECT codigoloja FROM routes WHERE loja_id IS NOT NULL))
           AS n_with_store
FROM (
    SELECT *, nomepolitica = 'CARTAO_P1' AND cpftitular <> '' AND row_number() OVER (
               PARTITION BY hour_start, nomepolitica, cpftitular
               ORDER BY instant, codigooperacao NULLS LAST, codigoloja NULLS LAST
           ) = 1 AS is_first
    FROM {{timed_proposals}}
    WHERE hour(instant) BETWEEN 7 AND 22
)
GROUP BY hour_start
