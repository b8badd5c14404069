SELECT id, idade, greatest(DATE '2025-02-28' - data_inicio_plano, 0) AS tenure_days,
       (SELECT count(*) FROM dependentes WHERE cliente_id = holder.id) AS dependents,
       (SELECT count(*) FROM ${service_conversations} WHERE cliente_id = holder.id) AS uses
FROM ${eligible_holder_rows} AS holder
WHERE idade <= 120 AND data_inicio_plano IS NOT NULL
