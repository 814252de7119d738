SELECT idrequisicao, count(DISTINCT tentativa) AS n_attempts,
       count(*) FILTER (status = 'usable') AS n_usable,
       count(*) FILTER (status = 'error') AS n_error,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       min(tentativa) FILTER (status = 'usable') AS first_good_attempt,
       CASE WHEN first_good_attempt <= 1 THEN 'ok' WHEN first_good_attempt <= 6 THEN 'retried' ELSE 'failed' END
           AS outcome
FROM {{classified_responses}}
GROUP BY idrequisicao
