SELECT idresposta, item_no, janela, try_cast(item ->> 'codigoOperacao' AS BIGINT) AS codigooperacao,
       json_extract_string(item, '$.proposta.entradas[*].PROP_CPF_TITULAR')[-1] AS cpftitular,
       json_extract_string(item, '$.proposta.entradas[*].PROP_COD_LOJA')[-1] AS codigoloja,
       json_extract_string(item, '$.proposta.entradas[*].PROP_VALOR_RENDA_BRUTA')[-1] AS prop_valor_renda_bruta,
       json_extract_string(item, '$.proposta.entradas[*].PROP_CEP_RESIDENCIAL')[-1] AS prop_cep_residencial,
       json_extract_string(item, '$.proposta.entradas[*].PROP_DATA_NASCIMENTO_TITULAR')[-1]
           AS prop_data_nascimento_titular
FROM {{response_items}}
WHERE servico = 'VARIAVEIS'
