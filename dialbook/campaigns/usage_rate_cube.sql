SELECT grouping(TIPO, FAIXA_ETARIA, PLANO)::INT AS rolled_up, TIPO, FAIXA_ETARIA, PLANO, count(*) AS contacts,
       count(*) FILTER (USO = 'USOU') AS used, count(DISTINCT TELEFONE) AS phones, used / contacts AS usage_rate
FROM ${contact_list}
GROUP BY CUBE (TIPO, FAIXA_ETARIA, PLANO)
HAVING contacts > 0
