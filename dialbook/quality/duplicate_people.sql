SELECT cpf_key, count(*) AS records, count(*) FILTER (tipo = 'TITULAR') AS holders,
       count(DISTINCT data_nascimento) AS birth_dates,
       first(tipo ORDER BY tipo DESC, id DESC) AS keep_tipo, first(id ORDER BY tipo DESC, id DESC) AS keep_id,
       first(nome ORDER BY tipo DESC, id DESC) AS nome,
       first(telefone ORDER BY tipo DESC, id DESC) FILTER (usable) AS telefone
FROM ${people}
WHERE cpf_key IS NOT NULL
GROUP BY cpf_key
HAVING records >= 2
