SELECT codigooperacao, cpftitular, codigoloja, hour_start, recebido_em,
       (epoch_us(recebido_em) - epoch_us(hour_start + INTERVAL 70 MINUTE)) // 1000000 AS seconds_late
FROM {{timed_proposals}}
WHERE recebido_em > hour_start + INTERVAL 70 MINUTE
