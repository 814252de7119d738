-- Proposals with a readable time, which is one that prints back as it was written.
SELECT *, date_trunc('hour', instant) AS hour_start
FROM (SELECT *, try_strptime(instante, '%d/%m/%Y %H:%M:%S.%g') AS instant FROM propostas)
WHERE strftime(instant, '%d/%m/%Y %H:%M:%S.%g') = instante AND year(instant) > 0
