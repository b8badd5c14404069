SELECT list.TELEFONE, TIPO, ID, NOME, IDADE,
       count(*) OVER phone AS contacts, count(DISTINCT cliente_id) OVER phone AS households
FROM ${contact_list} AS list JOIN ${phone_clean} USING (TIPO, ID)
WINDOW phone AS (PARTITION BY list.TELEFONE)
QUALIFY bool_and(USO = 'N.USOU') OVER phone
    AND row_number() OVER (phone ORDER BY TIPO DESC, IDADE DESC NULLS LAST, ID) = 1
