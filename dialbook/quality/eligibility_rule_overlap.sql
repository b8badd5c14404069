SELECT (status_cliente_id = 3) IS TRUE AS status_ok, (forma_pagamento_id IN (13, 14)) IS TRUE AS payment_ok,
       (plano_id IN (10, 19, 20)) IS FALSE AS plan_ok, (idade >= 18) IS TRUE AS age_ok,
       count(*) FILTER (tipo = 'TITULAR') AS holders, count(*) FILTER (tipo = 'DEPENDENTE') AS dependents,
       count(*) FILTER (usable) AS reachable
FROM ${phone_clean} JOIN clientes ON clientes.id = cliente_id
GROUP BY ALL
