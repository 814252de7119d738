-- Responses with their status, and the parsed body of the usable ones.
SELECT *, CASE WHEN status = 'usable' THEN try_cast(corpo AS JSON) END AS body
FROM (
    SELECT *,
           CASE
               WHEN json_type(try_cast(corpo AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN list_contains(json_keys(try_cast(corpo AS JSON)), 'errorMessage') THEN 'error'
               ELSE 'usable'
           END AS status
    FROM api_respostas
)
