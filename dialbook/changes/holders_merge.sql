FROM clientes WHERE id NOT IN (SELECT cliente_id FROM clientes_alteracoes)
UNION ALL BY NAME
SELECT * EXCLUDE (operacao, alterado_em, recebido_em) RENAME (cliente_id AS id, alteracao_id AS last_alteracao_id)
FROM ${changes_in_effect}
QUALIFY alterado_em = max(alterado_em) OVER (PARTITION BY cliente_id) AND operacao <> 'D'
