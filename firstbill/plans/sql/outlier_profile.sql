SELECT column_name, flg_naopagou, count(*) AS n_outliers, count(*) / any_value(class_rows) AS class_share,
       avg(outlier_value) AS mean, min(outlier_value) AS minimum, quantile_cont(outlier_value, 0.5) AS p50,
       quantile_cont(outlier_value, 0.9) AS p90, quantile_cont(outlier_value, 0.99) AS p99,
       max(outlier_value) AS maximum
FROM {{iqr_outliers}}
JOIN (SELECT flg_naopagou, count(*) AS class_rows FROM base_tratada GROUP BY ALL) USING (flg_naopagou)
GROUP BY column_name, flg_naopagou
