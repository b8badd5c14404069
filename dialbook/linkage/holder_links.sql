-- The pairs of holders, in both directions, whose households share a phone that is no dummy.
WITH owner AS (
    SELECT DISTINCT cliente_id, telefone
    FROM ${phone_clean}
    WHERE usable AND cliente_id IN (SELECT id FROM clientes)
    QUALIFY count(DISTINCT cliente_id) OVER (PARTITION BY telefone) <= 10
)
SELECT DISTINCT a.cliente_id AS here, b.cliente_id AS there
FROM owner AS a JOIN owner AS b USING (telefone)
WHERE here <> there
