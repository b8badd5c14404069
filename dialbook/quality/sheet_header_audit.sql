WITH tab AS (
    SELECT aba, arg_min(celulas, linha) AS header, count(*) - 1 AS row_count FROM planilha_linhas GROUP BY aba
),
expected AS (
    SELECT aba, row_count, unnest(['NOME', 'TELEFONE', 'CPF', 'DATA_NASCIMENTO', 'DATA_INICIO_PLANO', 'DESCONTO_VALOR',
                                   'DATA_CONTATO', 'RESULTADO', 'OBSERVACAO']) AS column_name
    FROM tab
),
typed AS (
    SELECT *, regexp_replace(upper(strip_accents(cell)), '[^A-Z]', '', 'g') AS letters
    FROM (SELECT aba, unnest(header) AS cell, generate_subscripts(header, 1) AS place FROM tab)
)
SELECT expected.aba, column_name,
       CASE WHEN count(cell) = 0 THEN 'missing' WHEN bool_or(cell = column_name) THEN 'repeated' ELSE 'misspelt' END
           AS fault,
       arg_min(cell, (letters <> replace(column_name, '_', ''), place)) AS typed_as, row_count
FROM expected
LEFT JOIN typed ON typed.aba = expected.aba
    AND levenshtein(letters, replace(column_name, '_', '')) <= 1
GROUP BY expected.aba, column_name, row_count
HAVING count(*) FILTER (cell = column_name) <> 1
