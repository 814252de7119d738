SELECT f.hour_start, r.loja_id, count(*) AS applicants
FROM (
    SELECT * FROM {{timed_proposals}}
    WHERE nomepolitica = 'CARTAO_P1' AND cpftitular <> '' AND hour(hour_start) BETWEEN 7 AND 22
    QUALIFY row_number() OVER (
        PARTITION BY hour_start, cpftitular ORDER BY instant, codigooperacao NULLS LAST, codigoloja NULLS LAST
    ) = 1
) f
JOIN {{store_routes}} r ON r.codigoloja = f.codigoloja AND r.loja_id IS NOT NULL
GROUP BY ALL
