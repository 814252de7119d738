SELECT column_name, count(value) AS n, q1, q2, q3,
       least(min(value) FILTER (side IS NULL), q1) AS whisker_low,
       greatest(max(value) FILTER (side IS NULL), q3) AS whisker_high,
       count(*) FILTER (side = 'low') AS n_below, count(*) FILTER (side = 'high') AS n_above
FROM {{fenced_cells}}
GROUP BY column_name, q1, q2, q3
