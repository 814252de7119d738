SELECT p.idpessoafisica, p.cpf, p.nome, d.descricao AS profissao
FROM t_pessoafisica p
JOIN t_dominio d ON d.dominio = 'PROFISSAO' AND d.id = p.idprofissao
WHERE d.descricao LIKE '%AUXILIAR%'
