SELECT id, id IN (SELECT cliente_id FROM ${service_conversations} WHERE day BETWEEN '2024-12-01' AND '2025-02-28')
           AS used
FROM ${eligible_holder_rows}
