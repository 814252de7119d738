SELECT linha, cpf, prop_valor_renda_bruta AS income, limite, count(*) OVER () AS n_matching
FROM {{parsed_amounts}}
WHERE flg_naopagou = 1 AND prop_valor_renda_bruta > 5000
ORDER BY linha
LIMIT 10
