-- The eligible holders, with every column of their table.
FROM clientes
WHERE status_cliente_id = 3 AND forma_pagamento_id IN (13, 14) AND plano_id NOT IN (10, 19, 20) AND idade >= 18
