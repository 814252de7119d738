SELECT idresposta, item_no, janela, try_cast(item ->> 'codigoOperacao' AS BIGINT) AS codigooperacao,
       item ->> 'codigoProposta' AS codigoproposta, item ->> 'instante' AS instante,
       item ->> 'instanteFim' AS instantefim, item ->> 'nomePolitica' AS nomepolitica,
       item ->> 'resultado' AS resultado
FROM {{response_items}}
WHERE servico = 'LISTA' AND total > 0
