SELECT * REPLACE (replace(profissao, ',', ' /') AS profissao)
FROM (
    SELECT DISTINCT t.* EXCLUDE (idtitular, datacadastro, limite), NULL::DECIMAL(28, 2) AS vlr_entrada,
           t.datacadastro, NULL::DATE AS datainicioatraso, t.limite, NULL::INT AS dias_atraso
    FROM {{decoded_customers}} t
    WHERE NOT EXISTS (SELECT 1 FROM t_clientecobranca c WHERE c.idtitular = t.idtitular)
)
