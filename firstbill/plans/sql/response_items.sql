-- The elements of each usable response's list of proposals.
SELECT idresposta, servico, janela, try_cast(body ->> 'quantidadeTotal' AS DOUBLE) AS total,
       unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
FROM (SELECT *, json_extract(body, '$.propostas[*]') AS items FROM {{classified_responses}})
