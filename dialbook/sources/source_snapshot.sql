SELECT table_name, count(cells) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM unnest(['clientes', 'dependentes', 'enderecos', 'status_cliente', 'formas_pagamento', 'planos',
             'historico_conversa', 'historico_conversa_tipo_assunto']) AS names(table_name)
LEFT JOIN (
    SELECT 'clientes' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes)
    UNION ALL SELECT 'dependentes' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dependentes)
    UNION ALL SELECT 'enderecos' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM enderecos)
    UNION ALL SELECT 'status_cliente' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM status_cliente)
    UNION ALL SELECT 'formas_pagamento' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM formas_pagamento)
    UNION ALL SELECT 'planos' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM planos)
    UNION ALL SELECT 'historico_conversa' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM historico_conversa)
    UNION ALL SELECT 'historico_conversa_tipo_assunto' AS table_name, id, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM historico_conversa_tipo_assunto)
) USING (table_name)
GROUP BY table_name
