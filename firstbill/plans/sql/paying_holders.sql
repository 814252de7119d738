-- Holders with a payment that counts.
SELECT idtitular
FROM t_pagamento
WHERE status = 'N' AND (origem = 'BOLETO' OR (origem = 'PAGAMENTO' AND meiotransacao <> 'C'))
