SELECT plano_id,
       row_number() OVER (PARTITION BY plano_id ORDER BY holders DESC, conversations DESC, topic_id)::INT AS place,
       topic_id, nome AS topic_name, holders, conversations,
       holders / (SELECT count(*) FROM clientes WHERE plano_id = reached.plano_id) AS reach
FROM (
    SELECT plano_id, topic_id, count(DISTINCT cliente_id) AS holders, count(DISTINCT used.id) AS conversations
    FROM ${service_conversations} AS used JOIN clientes ON clientes.id = cliente_id
    WHERE plano_id IS NOT NULL
    GROUP BY ALL
) AS reached
JOIN historico_conversa_tipo_assunto ON id = topic_id
QUALIFY place <= 5
