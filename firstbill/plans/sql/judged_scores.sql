-- Each outside score beside the label; the score is null where the row isn't judged.
SELECT scorer, label, CASE WHEN isfinite(cell) AND label IN (0, 1) THEN cell END AS score
FROM (SELECT flg_naopagou AS label, score_bv, prop_ns_score::DOUBLE AS prop_ns_score FROM base_tratada)
UNPIVOT INCLUDE NULLS (cell FOR scorer IN (score_bv, prop_ns_score))
