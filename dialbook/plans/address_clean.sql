SELECT id,
       regexp_replace(cep, '^[ \t]+|[ \t]+$|\t', '', 'g') AS cep,
       upper(regexp_replace(bairro, '^[ \t]+|[ \t]+$|\t', '', 'g')) AS bairro,
       upper(regexp_replace(cidade, '^[ \t]+|[ \t]+$|\t', '', 'g')) AS cidade
FROM enderecos
