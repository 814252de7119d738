WITH batch AS (
    SELECT loja_id, hour_start::DATE AS dt_carga, sum(applicants)::BIGINT AS n,
           TIMESTAMP '2018-11-24 23:30:00' AS loaded
    FROM {{applicants_per_store}}
    GROUP BY loja_id, dt_carga
)
SELECT c.id, c.loja_id, c.dt_carga, c.qnd_cpf_consultados + coalesce(b.n, 0) AS qnd_cpf_consultados,
       coalesce(b.loaded, c.create_date) AS create_date, coalesce(b.loaded, c.update_date) AS update_date
FROM base_captacao c
LEFT JOIN batch b USING (loja_id, dt_carga)
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM base_captacao) + row_number() OVER (ORDER BY loja_id, dt_carga),
       loja_id, dt_carga, n, loaded, loaded
FROM batch
ANTI JOIN base_captacao USING (loja_id, dt_carga)
