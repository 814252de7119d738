SELECT r.column_name, r.value AS level, count(*) AS n, c.code
FROM {{raw_cells}} r
JOIN (
    SELECT * FROM {{ordinal_codes}} UNPIVOT INCLUDE NULLS (code FOR coded IN (COLUMNS(* EXCLUDE linha)))
) c ON c.linha = r.row_key AND c.coded = 'enc_' || r.column_name
GROUP BY r.column_name, r.value, c.code
