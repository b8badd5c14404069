-- The change that counts for each holder and moment.
FROM clientes_alteracoes
QUALIFY row_number() OVER (PARTITION BY cliente_id, alterado_em ORDER BY alteracao_id DESC) = 1
