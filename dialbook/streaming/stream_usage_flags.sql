SELECT holder.id, if(count(used.id) > 0, 'USOU', 'N.USOU') AS uso, count(DISTINCT used.id) AS conversations,
       min(data_conversa) AS first_use, max(data_conversa) AS last_use
FROM ${eligible_holder_rows} AS holder LEFT JOIN ${service_conversations} AS used ON cliente_id = holder.id
GROUP BY holder.id
