SELECT strftime(hour_start + INTERVAL 1 HOUR, '%Y%m%d_%H') AS run_stamp, codigooperacao,
       nullif(codigoproposta, '') AS codigoproposta, instante, nullif(instantefim, '') AS instantefim,
       nullif(nomepolitica, '') AS nomepolitica, nullif(resultado, '') AS resultado,
       nullif(cpftitular, '') AS cpftitular, nullif(codigoloja, '') AS codigoloja
FROM {{timed_proposals}}
WHERE hour(instant) BETWEEN 7 AND 22
