SELECT cliente_id, count(*) AS qtd FROM ${service_conversations} GROUP BY ALL
