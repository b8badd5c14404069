SELECT field, value, count(*) AS occurrences, sum(count(*)) OVER (PARTITION BY field)::BIGINT AS field_total
FROM (SELECT telefone, cpf_digits AS cpf, lower(trim(email, ' ')) AS email FROM ${people})
UNPIVOT (value FOR field IN (telefone, cpf, email))
WHERE value <> ''
GROUP BY field, value
