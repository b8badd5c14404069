WITH merged AS MATERIALIZED ${holders_merge},
old_list AS (SELECT TIPO, ID::BIGINT AS ID, TELEFONE AS old_telefone, [*COLUMNS(*)] AS old_cells
             FROM (SELECT COLUMNS(*)::VARCHAR FROM ${contact_list})),
new_list AS (WITH clientes AS (FROM merged)
             SELECT TIPO, ID::BIGINT AS ID, TELEFONE AS new_telefone, [*COLUMNS(*)] AS new_cells
             FROM (SELECT COLUMNS(*)::VARCHAR FROM ${contact_list}))
SELECT TIPO, ID,
       CASE WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       [title FOR title, place IN
            ['TIPO', 'ID', 'DATA_INICIO_PLANO', 'DATA_NASCIMENTO', 'IDADE', 'FAIXA_ETARIA', 'NOME', 'GENERO',
             'TELEFONE', 'CPF', 'EMAIL', 'CEP', 'BAIRRO', 'CIDADE', 'STATUS', 'FORMA_PAGAMENTO', 'PLANO',
             'TEMPO_DE_CASA', 'DESCONTO_VALOR', 'TIPO_CONTRATO', 'USO']
        IF change_type = 'changed' AND old_cells[place] IS DISTINCT FROM new_cells[place]] AS changed_columns,
       old_telefone, new_telefone
FROM old_list FULL JOIN new_list USING (TIPO, ID)
WHERE old_cells IS DISTINCT FROM new_cells
