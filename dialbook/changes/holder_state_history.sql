WITH start AS (
    FROM (
        SELECT *, if(operacao = 'D', 'deleted', [status_cliente_id, forma_pagamento_id, plano_id]::VARCHAR) AS state
        FROM ${changes_in_effect}
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cliente_id ORDER BY alterado_em)
)
SELECT cliente_id, row_number() OVER (PARTITION BY cliente_id ORDER BY alterado_em)::INT AS version,
       status_cliente_id, forma_pagamento_id, plano_id, alterado_em AS valid_from, valid_to
FROM (SELECT *, lead(alterado_em) OVER (PARTITION BY cliente_id ORDER BY alterado_em) AS valid_to FROM start)
WHERE state <> 'deleted'
