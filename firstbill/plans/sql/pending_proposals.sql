SELECT h.janela, h.codigooperacao, count(*) AS n_listed
FROM {{proposal_headers}} h
ANTI JOIN {{proposal_variables}} v ON v.janela = h.janela AND v.codigooperacao = h.codigooperacao
WHERE h.codigooperacao IS NOT NULL
GROUP BY ALL
