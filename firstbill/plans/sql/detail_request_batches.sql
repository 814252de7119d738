SELECT hour_start, batch_no, count(*)::INT AS n_codes, list(codigooperacao ORDER BY codigooperacao) AS codes
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY hour_start ORDER BY codigooperacao) - 1) // 20)::INT AS batch_no
    FROM (SELECT DISTINCT hour_start, codigooperacao FROM {{timed_proposals}} WHERE codigooperacao IS NOT NULL)
)
GROUP BY ALL
