SELECT query_name, id AS row_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name,
       coalesce(unnest(cells), '') AS value
FROM (
    SELECT 'dependents' AS query_name, id,
           ['ID', 'CLIENTE_ID', 'DATA_NASCIMENTO', 'NOME', 'CPF', 'EMAIL', 'TELEFONE_CELULAR'] AS header,
           [id::VARCHAR, cliente_id::VARCHAR, strftime(data_nascimento, '%d/%m/%Y'), nome, cpf, email, telefone_celular]
               AS cells
    FROM dependentes
    UNION ALL
    SELECT 'birthdays', id, ['ID', 'NOME', 'DATA_NASCIMENTO', 'DATA_INICIO_PLANO', 'DIAS_CASA', 'DESCONTO_VALOR'],
           [id::VARCHAR, nome, strftime(data_nascimento, '%d/%m/%Y'), strftime(data_inicio_plano, '%d/%m/%Y'),
            dias_casa::VARCHAR, replace(desconto_valor::VARCHAR, '.', ',')]
    FROM clientes JOIN ${holder_tenure} USING (id) JOIN ${effective_price} USING (id)
    WHERE month(data_nascimento) = 2
)
