SELECT t.idtitular,
       count(DISTINCT c.idclientecobranca) AS n_cases,
       count(DISTINCT c.idclientecobranca) FILTER (c.status <> 'I') AS n_open_cases,
       count(e.idlancamento) AS n_entries,
       (sum(e.valor) FILTER (c.status <> 'I'))::DECIMAL(28, 2) AS open_amount,
       (DATE '2018-11-24' - min(c.datainicioatraso) FILTER (c.status <> 'I'))::INT AS dias_atraso
FROM t_titular t
LEFT JOIN t_clientecobranca c ON c.idtitular = t.idtitular
LEFT JOIN t_lancamento e ON e.idclientecobranca = c.idclientecobranca
GROUP BY t.idtitular
