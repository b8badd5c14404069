SELECT 'clientes' AS table_name, 'endereco_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT endereco_id AS key FROM clientes)
LEFT JOIN enderecos ON id = key
UNION ALL
SELECT 'clientes' AS table_name, 'status_cliente_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT status_cliente_id AS key FROM clientes)
LEFT JOIN status_cliente ON id = key
UNION ALL
SELECT 'clientes' AS table_name, 'forma_pagamento_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT forma_pagamento_id AS key FROM clientes)
LEFT JOIN formas_pagamento ON id = key
UNION ALL
SELECT 'clientes' AS table_name, 'plano_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT plano_id AS key FROM clientes)
LEFT JOIN planos ON id = key
UNION ALL
SELECT 'dependentes' AS table_name, 'cliente_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT cliente_id AS key FROM dependentes)
LEFT JOIN clientes ON id = key
UNION ALL
SELECT 'historico_conversa' AS table_name, 'cliente_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT cliente_id AS key FROM historico_conversa)
LEFT JOIN clientes ON id = key
UNION ALL
SELECT 'historico_conversa' AS table_name, 'historico_conversa_tipo_assunto_id' AS column_name,
       count(*) AS row_count, count(*) - count(key) AS null_rows, count(key) - count(id) AS dangling_rows,
       count(DISTINCT key) - count(DISTINCT id) AS dangling_values
FROM (SELECT historico_conversa_tipo_assunto_id AS key FROM historico_conversa)
LEFT JOIN historico_conversa_tipo_assunto ON id = key
