WITH address AS (
    SELECT id, cidade, regexp_replace(cep, '[^0-9]', '', 'g') AS code, if(length(code) = 8, code[:5], NULL) AS sector
    FROM ${address_clean}
)
SELECT id, sector, cidade, coalesce(winner, cidade) AS repaired_cidade,
       repaired_cidade IS DISTINCT FROM cidade AS changed
FROM address
LEFT JOIN (
    SELECT DISTINCT sector, cidade AS winner FROM address WHERE cidade <> ''
    QUALIFY 2 * count(*) OVER (PARTITION BY sector, cidade) > count(*) OVER (PARTITION BY sector)
) USING (sector)
