-- The sheet rows in typed form, with headers and days read leniently.
SELECT aba, record_no, cells[1] AS nome,
       CASE WHEN regexp_full_match(national_number, '..9.{8}|..[2-5].{7}')
            -- The dummy phones that could be dialled.
            AND regexp_replace(cells[2], '[ ()-]', '', 'g')
                NOT IN ('51900000000', '51999988888', '51999999999', '99999999999')
            THEN '55' || national_number END AS dial_number,
       CASE WHEN length(cpf_digits) BETWEEN 9 AND 11 AND try_cast(cpf_digits AS BIGINT) % 11111111111 <> 0
            THEN lpad(cpf_digits, 11, '0') END AS cpf_key,
       CASE WHEN length(iso_day) = 10 AND try_cast(iso_day AS DATE)::VARCHAR = iso_day
            THEN try_cast(iso_day AS DATE) END AS call_day,
       upper(trim(cells[5], ' ')) AS outcome, cells[6] AS observacao
FROM (
    SELECT aba, record_no,
           [coalesce(celulas[list_position(header, title)], '')
            FOR title IN ['NOME', 'TELEFONE', 'CPF', 'DATA_CONTATO', 'RESULTADO', 'OBSERVACAO']] AS cells,
           ltrim(regexp_replace(cells[2], '[^0-9]', '', 'g'), '0') AS digits,
           if(length(digits) IN (12, 13) AND digits LIKE '55%', digits[3:], digits) AS national_number,
           regexp_replace(cells[3], '[^0-9]', '', 'g') AS cpf_digits,
           trim(cells[4], ' ') AS typed_day,
           if(typed_day LIKE '__/__/____', concat_ws('-', typed_day[7:], typed_day[4:5], typed_day[:2]), typed_day)
               AS iso_day
    FROM (
        SELECT *, row_number() OVER tab AS record_no,
               first_value([upper(trim(cell, ' ')) FOR cell IN celulas]) OVER tab AS header
        FROM planilha_linhas
        WINDOW tab AS (PARTITION BY aba ORDER BY linha)
    )
    WHERE record_no > 1
)
