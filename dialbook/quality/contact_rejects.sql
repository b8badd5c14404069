SELECT tipo, person.id, cliente_id,
       CASE WHEN clientes.id IS NULL THEN 'no_holder'
            WHEN status_cliente_id IS DISTINCT FROM 3 THEN 'status'
            WHEN coalesce(forma_pagamento_id, 0) NOT IN (13, 14) THEN 'payment'
            WHEN coalesce(plano_id, 10) IN (10, 19, 20) THEN 'plan'
            WHEN coalesce(idade, 0) < 18 THEN 'age'
            WHEN coalesce(person.telefone, '') = '' THEN 'no_phone'
            ELSE 'blocked_phone' END AS reason
FROM ${phone_clean} AS person
ANTI JOIN ${contact_list} USING (tipo, id)
LEFT JOIN clientes ON clientes.id = cliente_id
