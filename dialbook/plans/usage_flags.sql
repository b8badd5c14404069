SELECT tipo, id, cliente_id, if(qtd IS NULL, 'N.USOU', 'USOU') AS uso
FROM ${people} LEFT JOIN ${usage_counts} USING (cliente_id)
WHERE cliente_id IN (SELECT id FROM clientes)
