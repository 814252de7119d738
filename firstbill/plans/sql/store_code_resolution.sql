SELECT p.codigoloja, p.n_proposals, count(DISTINCT r.filial) AS n_branches, count(r.loja_id) AS n_stores,
       CASE WHEN n_branches = 0 THEN 'no_branch' WHEN n_stores = 0 THEN 'no_store'
            WHEN n_stores = 1 THEN 'ok' ELSE 'ambiguous' END AS outcome
FROM (SELECT codigoloja, count(*) AS n_proposals FROM propostas WHERE codigoloja IS NOT NULL GROUP BY ALL) p
LEFT JOIN {{store_routes}} r ON r.codigoloja = p.codigoloja
GROUP BY p.codigoloja, p.n_proposals
