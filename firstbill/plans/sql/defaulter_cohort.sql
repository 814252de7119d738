SELECT * REPLACE (replace(profissao, ',', ' /') AS profissao)
FROM (
    SELECT t.* EXCLUDE (idtitular, datacadastro, limite), sum(e.valor)::DECIMAL(28, 2) AS vlr_entrada,
           t.datacadastro, c.datainicioatraso, t.limite,
           (DATE '2018-11-24' - c.datainicioatraso)::INT AS dias_atraso
    FROM {{decoded_customers}} t
    JOIN t_clientecobranca c ON c.idtitular = t.idtitular
    JOIN t_lancamento e ON e.idclientecobranca = c.idclientecobranca
    WHERE c.status <> 'I' AND DATE '2018-11-24' - c.datainicioatraso > 90
      AND NOT EXISTS (SELECT 1 FROM {{paying_holders}} g WHERE g.idtitular = t.idtitular)
    GROUP BY ALL
)
