WITH customers AS (
    SELECT *, 1 AS flg_naopagou FROM {{defaulter_cohort}}
    UNION ALL
    SELECT *, 0 FROM {{good_standing_cohort}}
), latest AS (
    SELECT * FROM {{proposal_variables}}
    WHERE regexp_full_match(cpftitular, '[0-9]{1,11}') AND ltrim(cpftitular, '0') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY lpad(cpftitular, 11, '0')
        ORDER BY codigooperacao DESC NULLS LAST, idresposta DESC, item_no DESC
    ) = 1
)
SELECT c.*, v.codigooperacao, v.prop_valor_renda_bruta, v.prop_cep_residencial, v.prop_data_nascimento_titular
FROM customers c
JOIN latest v ON lpad(c.cpf, 11, '0') = lpad(v.cpftitular, 11, '0')
WHERE regexp_full_match(c.cpf, '[0-9]{1,11}')
