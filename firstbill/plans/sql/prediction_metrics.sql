SELECT *,
       CASE WHEN balanced_accuracy IS NOT NULL
            THEN rank() OVER (ORDER BY balanced_accuracy::DECIMAL(18, 14) DESC NULLS LAST) END::INT AS place
FROM (
    SELECT scorer, cutoff, count(hit) AS n, avg(hit) AS accuracy,
           (avg(hit) FILTER (label = 0) + avg(hit) FILTER (label = 1)) / 2 AS balanced_accuracy,
           avg(1 - hit) AS mse, 1 - mse / nullif(var_pop(label) FILTER (hit IS NOT NULL), 0) AS r2
    FROM (
        SELECT *, (label = (score < cutoff)::INT)::INT AS hit
        FROM (SELECT *, unnest([300, 400, 500, 600, 700]) AS cutoff FROM {{judged_scores}})
    )
    GROUP BY scorer, cutoff
)
