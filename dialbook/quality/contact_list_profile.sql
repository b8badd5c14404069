WITH sheet AS ${contact_list_publish},
frequency AS (
    SELECT column_name, value, count(*) AS times
    FROM sheet UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    WHERE value <> ''
    GROUP BY ALL
)
SELECT column_name, column_no::INT AS column_no, (SELECT count(*) FROM sheet) AS row_count,
       ((SELECT count(*) FROM sheet) - coalesce(sum(times), 0))::BIGINT AS empty_values,
       count(value) AS distinct_values, coalesce(max(length(value)), 0)::INT AS max_length,
       first(value ORDER BY times DESC, value) AS top_value, coalesce(max(times), 0) AS top_count
FROM unnest(['TIPO', 'ID', 'DATA_INICIO_PLANO', 'DATA_NASCIMENTO', 'IDADE', 'FAIXA_ETARIA', 'NOME', 'GENERO',
             'TELEFONE', 'CPF', 'EMAIL', 'CEP', 'BAIRRO', 'CIDADE', 'STATUS', 'FORMA_PAGAMENTO', 'PLANO',
             'TEMPO_DE_CASA', 'DESCONTO_VALOR', 'TIPO_CONTRATO', 'USO'])
     WITH ORDINALITY AS header(column_name, column_no)
LEFT JOIN frequency USING (column_name)
GROUP BY column_name, column_no
