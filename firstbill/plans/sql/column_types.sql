-- The columns of the analysis table with their type, and whether they are measures.
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
           AS data_type,
       column_name IN ('prop_valor_renda_bruta', 'gtwr_0304_pends_fins_vl_tot_')
       OR (column_type <> 'VARCHAR' AND column_name NOT IN (
           'linha', 'flg_naopagou', 'prop_cep_residencial', 'nome_igual_receita', 'nome_igual_boavista'
       )) AS is_measure
FROM (DESCRIBE base_tratada)
