-- The Mann-Whitney statistic, from mid-ranks.
SELECT scorer, count(score) FILTER (label = 1) AS n_defaulters, count(score) FILTER (label = 0) AS n_payers,
       (sum(mid_rank) FILTER (label = 0 AND score IS NOT NULL) - n_payers * (n_payers + 1) / 2)
       / nullif(n_payers * n_defaulters, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mid_rank
    FROM {{judged_scores}}
)
GROUP BY scorer
