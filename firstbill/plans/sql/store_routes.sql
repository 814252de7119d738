-- Each distinct crosswalk row with the stores that its branch names, if any.
SELECT b.codigoloja, b.filial, s.id AS loja_id
FROM (SELECT DISTINCT codigoloja, filial FROM dim_depara) b
LEFT JOIN t_dominio s
    ON s.dominio = 'LOJA_CAPTACAO' AND s.descricao = CASE b.filial WHEN 'JAÇANA' THEN 'JACANA' ELSE b.filial END
