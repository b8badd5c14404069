SELECT id, cliente_id, topic_id, data_conversa, data_conversa::DATE AS conversation_day,
       CASE WHEN cliente_id IS NULL THEN 'no_holder'
            WHEN data_conversa IS NULL THEN 'no_time'
            WHEN topic_id IN (SELECT id FROM historico_conversa_tipo_assunto) THEN 'accepted'
            ELSE 'bad_topic' END AS verdict
FROM ${distinct_conversations}
