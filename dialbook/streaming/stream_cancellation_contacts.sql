SELECT DISTINCT alteracao_id, id AS conversation_id, cliente_id, alterado_em, data_conversa, topic_id
FROM clientes_alteracoes JOIN ${distinct_conversations} USING (cliente_id)
WHERE status_cliente_id = 5 AND operacao <> 'D'
  AND data_conversa BETWEEN alterado_em - INTERVAL 168 HOURS AND alterado_em
