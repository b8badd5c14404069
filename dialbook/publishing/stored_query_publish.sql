SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (SELECT * REPLACE (strftime(DATA_NASCIMENTO, '%d/%m/%Y') AS DATA_NASCIMENTO) FROM ${dependents_with_holders})
