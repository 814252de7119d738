SELECT 't_pessoafisica' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_pessoafisica)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 't_titular' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_titular)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 't_limitecredito' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_limitecredito)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 't_clientecobranca' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_clientecobranca)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 't_lancamento' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_lancamento)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 't_pagamento' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_pagamento)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 't_dominio' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM t_dominio)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
