SELECT plano_id, forma_pagamento_id, plano, count(*) AS holders, count(desconto_valor) AS priced,
       coalesce(sum(desconto_valor), 0)::DECIMAL(22, 2) AS monthly_total,
       sum(greatest(mensalidade - desconto_valor, 0))::DECIMAL(22, 2) AS discount_total,
       coalesce(sum(desconto_valor) FILTER (qtd IS NULL), 0)::DECIMAL(22, 2) AS non_user_total,
       list(desconto_valor ORDER BY desconto_valor NULLS LAST)[(priced + 1) // 2] AS median_price
FROM ${eligible_holders}
JOIN ${effective_price} USING (id, forma_pagamento_id)
LEFT JOIN ${usage_counts} ON cliente_id = id
GROUP BY plano_id, forma_pagamento_id, plano
