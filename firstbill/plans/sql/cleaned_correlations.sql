WITH cells AS (
    SELECT *
    FROM (
        SELECT linha, COLUMNS('^(flg_|tempo|num_|limite|score_|prop_|faixa_|enc_)|qtde')::DOUBLE
        FROM {{clean_features}}
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE linha)))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS r
FROM cells a
JOIN cells b ON a.linha = b.linha AND a.column_name > b.column_name
GROUP BY a.column_name, b.column_name
