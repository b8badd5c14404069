SELECT aba AS ABA, linha::VARCHAR AS LINHA, coalesce(nome, '') AS NOME,
       if(start::VARCHAR = typed.data_inicio_plano AND year(start) BETWEEN 1 AND 9999,
          strftime(start, '%d/%m/%Y'), '') AS DATA_INICIO_PLANO,
       if(birth::VARCHAR = typed.data_nascimento AND year(birth) BETWEEN 1 AND 9999,
          strftime(birth, '%d/%m/%Y'), '') AS DATA_NASCIMENTO,
       if(regexp_full_match(typed.desconto_valor, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(price),
          replace(printf('%.2f', price), '.', ','), '') AS DESCONTO_VALOR
FROM (
    SELECT *, try_cast(data_inicio_plano AS DATE) AS start, try_cast(data_nascimento AS DATE) AS birth,
           try_cast(desconto_valor AS DOUBLE) AS price
    FROM ${sheet_read}
) AS typed
