SELECT telefone, count(DISTINCT cliente_id) AS households, count(*) AS people,
       count(*) FILTER (tipo = 'TITULAR') AS holders, min(cliente_id) AS first_cliente_id,
       households > 10 AS suspect
FROM ${phone_clean}
WHERE usable AND cliente_id IS NOT NULL
GROUP BY telefone
HAVING households >= 2
