WITH record AS (
    SELECT tipo, id, data_nascimento,
           regexp_replace(translate(lower(nome), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[^a-z]', '', 'g') AS folded
    FROM ${people}
    WHERE length(folded) >= 6 AND data_nascimento <> DATE '1900-01-01'
)
SELECT a.tipo AS a_tipo, a.id AS a_id, b.tipo AS b_tipo, b.id AS b_id, data_nascimento,
       levenshtein(a.folded, b.folded)::INT AS distance
FROM record AS a JOIN record AS b USING (data_nascimento)
WHERE (a.tipo > b.tipo OR a.tipo = b.tipo AND a.id < b.id) AND distance <= 2
