SELECT date_trunc('month', day)::DATE AS usage_month,
       CASE WHEN alteracao_id IS NULL THEN clientes.plano_id WHEN operacao <> 'D' THEN change.plano_id END AS plano_id,
       count(*) AS conversations, count(DISTINCT used.cliente_id) AS holders,
       count(*) - count(alteracao_id) AS assumed
FROM (SELECT DISTINCT * FROM ${service_conversations} WHERE day IS NOT NULL) AS used
ASOF LEFT JOIN ${changes_in_effect} AS change
    ON change.cliente_id = used.cliente_id AND data_conversa >= alterado_em
LEFT JOIN clientes ON clientes.id = used.cliente_id
GROUP BY 1, 2
