SELECT aba, linha, cells[1] AS nome, cells[2] AS telefone, cells[3] AS cpf, cells[4] AS data_nascimento,
       cells[5] AS data_inicio_plano, cells[6] AS desconto_valor, cells[7] AS data_contato,
       cells[8] AS resultado, cells[9] AS observacao
FROM (
    SELECT aba, linha,
           [if(list_contains(header, title), coalesce(celulas[list_position(header, title)], ''), NULL)
            FOR title IN ['NOME', 'TELEFONE', 'CPF', 'DATA_NASCIMENTO', 'DATA_INICIO_PLANO', 'DESCONTO_VALOR',
                          'DATA_CONTATO', 'RESULTADO', 'OBSERVACAO']] AS cells
    FROM (
        SELECT *, first_value(celulas) OVER tab AS header
        FROM planilha_linhas
        WINDOW tab AS (PARTITION BY aba ORDER BY linha)
        QUALIFY row_number() OVER tab > 1
    )
)
