-- The sheet rows with phone, tax id, day and outcome in comparable form.
SELECT regexp_replace(telefone, '[ ()-]', '', 'g') AS phone,
       regexp_replace(cpf, '[^0-9]', '', 'g') AS cpf_digits,
       CASE WHEN length(cpf_digits) BETWEEN 9 AND 11 AND try_cast(cpf_digits AS BIGINT) % 11111111111 <> 0
            THEN lpad(cpf_digits, 11, '0') END AS cpf_key,
       CASE WHEN length(data_contato) = 10 AND try_cast(data_contato AS DATE)::VARCHAR = data_contato
            THEN try_cast(data_contato AS DATE) END AS day,
       upper(trim(coalesce(resultado, ''), ' ')) AS outcome
FROM ${sheet_read}
