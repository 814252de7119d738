SELECT scorer, cell // 2 AS actual, cell % 2 AS predicted,
       count(*) FILTER (label = cell // 2 AND (score < 500)::INT = cell % 2) AS n
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM {{judged_scores}})
GROUP BY scorer, cell
