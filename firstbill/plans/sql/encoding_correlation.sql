SELECT column_name, count(code + score) AS n, CASE WHEN isfinite(corr(code, score)) THEN corr(code, score) END AS r
FROM (
    SELECT CASE WHEN isfinite(score_bv) THEN score_bv END AS score,
           CASE case_score_x_loja WHEN 'F' THEN 1 WHEN 'E' THEN 1 WHEN 'D-' THEN 1.5 WHEN 'D' THEN 2 WHEN 'C' THEN 3
               WHEN 'B-' THEN 3.5 WHEN 'B' THEN 4 WHEN 'A' THEN 5 END::DOUBLE AS case_score_x_loja,
           list_position(['SEGUIR - P', 'SEGUIR - A', 'SEGUIR-ALM'], flx_acsp_verificacao_end)::DOUBLE
               AS flx_acsp_verificacao_end
    FROM base_tratada
) UNPIVOT INCLUDE NULLS (code FOR column_name IN (case_score_x_loja, flx_acsp_verificacao_end))
GROUP BY column_name
