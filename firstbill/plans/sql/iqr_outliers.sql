SELECT column_name, row_key AS linha, value AS outlier_value, side, label AS flg_naopagou
FROM {{fenced_cells}}
WHERE side IS NOT NULL AND column_name IN ('tempoempregado', 'tempomoradiaanos', 'prop_valor_renda_bruta')
