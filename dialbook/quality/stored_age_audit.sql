SELECT id, idade AS stored_age, computed_age, coalesce(as_stored.band, 'Idade inválida') AS stored_band,
       coalesce(as_computed.band, 'Idade inválida') AS computed_band,
       CASE WHEN computed_age >= 18 AND coalesce(idade, 0) < 18 THEN 'wrongly_excluded'
            WHEN computed_age < 18 AND idade >= 18 THEN 'wrongly_included'
            ELSE 'none' END AS effect
FROM (SELECT *, (2025 - year(data_nascimento) - (month(data_nascimento) > 2)::INT)::INT AS computed_age FROM clientes)
LEFT JOIN ${age_bands} AS as_stored ON idade BETWEEN as_stored.youngest AND as_stored.oldest
LEFT JOIN ${age_bands} AS as_computed ON computed_age BETWEEN as_computed.youngest AND as_computed.oldest
WHERE computed_age IS NOT NULL AND idade IS DISTINCT FROM computed_age
