SELECT tipo, id, data_nascimento, idade, coalesce(band, 'Idade inválida') AS faixa_etaria
FROM ${people} LEFT JOIN ${age_bands} ON idade BETWEEN youngest AND oldest
