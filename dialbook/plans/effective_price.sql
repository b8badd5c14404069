SELECT clientes.id, forma_pagamento_id,
       CASE forma_pagamento_id WHEN 13 THEN mensalidade_cartao_credito WHEN 14 THEN mensalidade_carne END
           AS mensalidade,
       CASE
           WHEN forma_pagamento_id = 13 AND valor_desconto_cartao_credito <> 0 THEN valor_desconto_cartao_credito
           WHEN forma_pagamento_id = 14 AND valor_desconto_carne <> 0 THEN valor_desconto_carne
           ELSE mensalidade
       END AS desconto_valor,
       coalesce(tipo_contrato, 'Contrato digital') AS tipo_contrato
FROM clientes LEFT JOIN planos ON planos.id = plano_id
