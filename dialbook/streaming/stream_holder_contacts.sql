WITH merged AS MATERIALIZED ${holders_merge}
FROM (
    WITH clientes AS (FROM merged)
    SELECT id, nome, telefone, plano, desconto_valor
    FROM ${eligible_holders} JOIN ${effective_price} USING (id) JOIN ${phone_clean} USING (id)
    WHERE tipo = 'TITULAR' AND usable
)
