SELECT t.idtitular,
       CASE
           WHEN p.idpessoafisica IS NULL THEN 'no_person'
           WHEN p.datacadastro IS NULL OR p.datacadastro < DATE '2017-01-01' THEN 'before_cutoff'
           WHEN NOT EXISTS (SELECT 1 FROM t_dominio s WHERE s.dominio = 'LOJA' AND s.id = t.idlojacadastro)
               THEN 'unknown_store'
           WHEN NOT coalesce(
               p.idescolaridade IN (SELECT id FROM t_dominio WHERE dominio = 'ESCOLARIDADE')
               AND p.idestadocivil IN (SELECT id FROM t_dominio WHERE dominio = 'ESTADOCIVIL')
               AND p.idprofissao IN (SELECT id FROM t_dominio WHERE dominio = 'PROFISSAO')
               AND p.idmoradia IN (SELECT id FROM t_dominio WHERE dominio = 'MORADIA')
               AND p.idocupacao IN (SELECT id FROM t_dominio WHERE dominio = 'OCUPACAO'), false
           ) THEN 'unknown_code'
           WHEN NOT EXISTS (SELECT 1 FROM t_limitecredito l WHERE l.idtitular = t.idtitular) THEN 'no_limit'
           WHEN NOT EXISTS (SELECT 1 FROM t_clientecobranca c WHERE c.idtitular = t.idtitular) THEN 'good_standing'
           WHEN EXISTS (SELECT 1 FROM {{paying_holders}} g WHERE g.idtitular = t.idtitular) THEN 'has_paid'
           WHEN EXISTS (
               SELECT 1 FROM t_clientecobranca c JOIN t_lancamento e USING (idclientecobranca)
               WHERE c.idtitular = t.idtitular AND c.status <> 'I' AND DATE '2018-11-24' - c.datainicioatraso > 90
           ) THEN 'defaulter'
           ELSE 'not_overdue'
       END AS outcome
FROM t_titular t
LEFT JOIN t_pessoafisica p ON p.idpessoafisica = t.idtitular
