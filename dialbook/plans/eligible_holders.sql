SELECT holder.id, holder.nome, idade, forma_pagamento_id, plano_id, cep, bairro, cidade,
       (SELECT nome FROM status_cliente WHERE id = status_cliente_id) AS status,
       (SELECT nome FROM formas_pagamento WHERE id = forma_pagamento_id) AS forma_pagamento,
       planos.nome AS plano, mensalidade_carne, mensalidade_cartao_credito
FROM ${eligible_holder_rows} AS holder
LEFT JOIN enderecos ON enderecos.id = endereco_id
LEFT JOIN planos ON planos.id = plano_id
