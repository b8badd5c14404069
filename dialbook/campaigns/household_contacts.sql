WITH person AS (FROM ${people} WHERE cliente_id IN (SELECT id FROM ${eligible_holder_rows}))
FROM (
    SELECT cliente_id, count(*) - 1 AS dependents,
           count(*) FILTER (tipo = 'DEPENDENTE' AND idade BETWEEN 0 AND 17) AS minors,
           count(DISTINCT telefone) FILTER (usable) AS phones
    FROM person GROUP BY cliente_id
)
LEFT JOIN (
    SELECT DISTINCT ON (cliente_id) cliente_id, telefone AS best_phone, tipo AS best_tipo, id AS best_id
    FROM person WHERE usable AND idade >= 18
    ORDER BY cliente_id, tipo DESC, data_nascimento, id
) USING (cliente_id)
