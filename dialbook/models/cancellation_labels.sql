SELECT id, status_cliente_id = 5 AS cancelled FROM clientes WHERE status_cliente_id IN (3, 5)
