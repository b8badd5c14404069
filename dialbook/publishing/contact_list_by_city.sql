SELECT CIDADE, count(*) AS contacts, count(*) FILTER (TIPO = 'TITULAR') AS holders,
       count(*) FILTER (USO = 'N.USOU') AS non_users, count(DISTINCT TELEFONE) AS phones
FROM ${contact_list_publish}
GROUP BY CIDADE
