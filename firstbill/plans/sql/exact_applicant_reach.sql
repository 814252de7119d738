SELECT codigoloja, count(*) AS n_proposals, count(DISTINCT cpftitular) AS applicants
FROM propostas
WHERE nomepolitica = 'CARTAO_P1' AND codigoloja IS NOT NULL AND cpftitular <> ''
GROUP BY codigoloja
