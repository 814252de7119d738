WITH classes AS (
    SELECT scorer, class::VARCHAR AS class_name,
           coalesce(sum(n) FILTER (actual = class AND predicted = class)
                    / nullif(sum(n) FILTER (predicted = class), 0), 0) AS "precision",
           coalesce(sum(n) FILTER (actual = class AND predicted = class)
                    / nullif(sum(n) FILTER (actual = class), 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           (sum(n) FILTER (actual = class))::BIGINT AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{confusion_matrix}})
    GROUP BY scorer, class
)
SELECT * FROM classes
UNION ALL
SELECT scorer, 'total', coalesce(sum("precision" * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM classes
GROUP BY scorer
