SELECT column_name, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_filled,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       top_count / nullif(n_filled, 0) AS top_share, 100 * top_count >= 99 * n_filled AS low_information
FROM {{level_counts}}
WHERE column_name <> 'linha'
GROUP BY column_name
