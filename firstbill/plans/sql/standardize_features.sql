SELECT linha,
       coalesce(
           (COLUMNS(* EXCLUDE linha) - avg(COLUMNS(* EXCLUDE linha)) OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE linha)) OVER (), 0),
           0
       )
FROM {{numeric_features}}
