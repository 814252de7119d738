SELECT h.* EXCLUDE (idresposta, item_no), v.cpftitular, v.codigoloja
FROM {{proposal_headers}} h
JOIN {{proposal_variables}} v ON v.janela = h.janela AND v.codigooperacao = h.codigooperacao
