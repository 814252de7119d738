SELECT t.idlojacadastro, date_trunc('month', p.datacadastro)::DATE AS month_start, s.descricao AS nomefantasia,
       count(*) FILTER (a.outcome = 'defaulter') AS n_defaulters,
       count(*) FILTER (a.outcome = 'good_standing') AS n_good,
       avg((a.outcome = 'defaulter')::INT) AS default_rate
FROM {{cohort_assignment}} a
JOIN t_titular t ON t.idtitular = a.idtitular
JOIN t_pessoafisica p ON p.idpessoafisica = a.idtitular
JOIN t_dominio s ON s.dominio = 'LOJA' AND s.id = t.idlojacadastro
WHERE a.outcome IN ('defaulter', 'good_standing')
GROUP BY ALL
