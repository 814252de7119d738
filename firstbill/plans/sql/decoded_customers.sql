-- Holders who can be in a cohort, once per limit row, with their codes described.
SELECT t.idtitular, p.cpf, p.nome, p.sexo, p.tempoempregado, p.tempomoradiaanos, p.estadonatal, p.cidadenatal,
       e.descricao AS escolaridade, c.descricao AS estadocivil, f.descricao AS profissao,
       m.descricao AS moradia, o.descricao AS ocupacao, p.dataadmissaoprofissao,
       coalesce(t.num_dependentes, 0) AS num_dependentes, coalesce(t.num_filhos, 0) AS num_filhos,
       t.possuiveiculo, p.datacadastro, l.limiteaplicado AS limite
FROM t_titular t
JOIN t_pessoafisica p ON p.idpessoafisica = t.idtitular
JOIN t_limitecredito l ON l.idtitular = t.idtitular
JOIN t_dominio s ON s.dominio = 'LOJA' AND s.id = t.idlojacadastro
JOIN t_dominio e ON e.dominio = 'ESCOLARIDADE' AND e.id = p.idescolaridade
JOIN t_dominio c ON c.dominio = 'ESTADOCIVIL' AND c.id = p.idestadocivil
JOIN t_dominio f ON f.dominio = 'PROFISSAO' AND f.id = p.idprofissao
JOIN t_dominio m ON m.dominio = 'MORADIA' AND m.id = p.idmoradia
JOIN t_dominio o ON o.dominio = 'OCUPACAO' AND o.id = p.idocupacao
WHERE p.datacadastro >= DATE '2017-01-01'
