-- Every holder and dependent, with cleaned phone and tax id key. The day is 2025-02-28, on which
-- everybody born in January or February has had their birthday.
SELECT *,
       regexp_replace(telefone_raw, '[ ()-]', '', 'g') AS telefone,
       -- The dummy phones.
       coalesce(telefone, '') NOT IN ('', '000000000', '0000000000', '00000000000', '51', '51000000', '51000000000',
                                      '51900000000', '51999988888', '51999999999', '99999999999') AS usable,
       regexp_replace(cpf, '[^0-9]', '', 'g') AS cpf_digits,
       CASE WHEN length(cpf_digits) BETWEEN 9 AND 11 AND try_cast(cpf_digits AS BIGINT) % 11111111111 <> 0
            THEN lpad(cpf_digits, 11, '0') END AS cpf_key
FROM (
    SELECT 'TITULAR' AS tipo, id, id AS cliente_id, nome, cpf, email, data_nascimento, idade, genero,
           telefone AS telefone_raw
    FROM clientes
    UNION ALL BY NAME
    SELECT 'DEPENDENTE' AS tipo, * RENAME (telefone_celular AS telefone_raw),
           (2025 - year(data_nascimento) - (month(data_nascimento) > 2)::INT)::INT AS idade
    FROM dependentes
)
