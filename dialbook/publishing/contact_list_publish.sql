SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * REPLACE (
        strftime(DATA_INICIO_PLANO, '%d/%m/%Y') AS DATA_INICIO_PLANO,
        strftime(DATA_NASCIMENTO, '%d/%m/%Y') AS DATA_NASCIMENTO,
        replace(DESCONTO_VALOR::VARCHAR, '.', ',') AS DESCONTO_VALOR
    )
    FROM ${contact_list}
)
