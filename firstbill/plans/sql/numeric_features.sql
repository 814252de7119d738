-- The sixteen numeric features of the cleaned rows, with null as zero.
SELECT linha, coalesce(COLUMNS('^(tempo.*|num_.*|limite|score_bv|faixa_renda_bruta|enc_.*)$')::DOUBLE, 0)
FROM {{clean_features}}
