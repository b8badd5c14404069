WITH refusal AS (FROM ${sheet_entries} WHERE outcome = 'NAO LIGAR')
SELECT TIPO, ID, list.NOME, list.TELEFONE, USO
FROM ${contact_list} AS list JOIN ${people} AS person USING (TIPO, ID)
WHERE NOT EXISTS (FROM refusal WHERE refusal.phone = list.TELEFONE)
  AND NOT EXISTS (FROM refusal WHERE refusal.cpf_key = person.cpf_key)
