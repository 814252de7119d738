-- Applicants per store in the landed responses, whose hour is the one that was asked for.
WITH timed AS (
    SELECT *, date_trunc('hour', janela) AS hour_start
    FROM (SELECT *, try_strptime(instante, '%d/%m/%Y %H:%M:%S.%g') AS instant FROM {{proposal_details}})
    WHERE strftime(instant, '%d/%m/%Y %H:%M:%S.%g') = instante AND year(instant) > 0
)
SELECT f.hour_start, r.loja_id, count(*) AS applicants
FROM (
    SELECT * FROM timed
    WHERE nomepolitica = 'CARTAO_P1' AND cpftitular <> '' AND hour(hour_start) BETWEEN 7 AND 22
    QUALIFY row_number() OVER (
        PARTITION BY hour_start, cpftitular ORDER BY instant, codigooperacao NULLS LAST, codigoloja NULLS LAST
    ) = 1
) f
JOIN {{store_routes}} r ON r.codigoloja = f.codigoloja AND r.loja_id IS NOT NULL
GROUP BY ALL
