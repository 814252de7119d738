SELECT s.descricao AS nomefantasia, p.cpf, p.nome, sum(e.valor)::DECIMAL(28, 2) AS vlr_entrada, p.datacadastro,
       c.datainicioatraso, l.limiteaplicado AS limite, (DATE '2018-11-24' - c.datainicioatraso)::INT AS dias_atraso
FROM t_titular t
JOIN t_pessoafisica p ON p.idpessoafisica = t.idtitular
JOIN t_dominio s ON s.dominio = 'LOJA' AND s.id = t.idlojacadastro
JOIN t_limitecredito l ON l.idtitular = t.idtitular
JOIN t_clientecobranca c ON c.idtitular = t.idtitular
JOIN t_lancamento e ON e.idclientecobranca = c.idclientecobranca
WHERE p.datacadastro >= DATE '2018-01-01' AND c.status <> 'I'
  AND NOT EXISTS (SELECT 1 FROM {{paying_holders}} g WHERE g.idtitular = t.idtitular)
GROUP BY t.idtitular, s.descricao, p.cpf, p.nome, p.datacadastro, c.datainicioatraso, l.limiteaplicado
