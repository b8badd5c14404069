-- The eligible non-users with a usable phone and no refusal under its number or their tax id.
WITH refusal AS (FROM ${noted_calls} WHERE strip_accents(outcome) = 'NAO LIGAR')
SELECT id
FROM (SELECT *, ltrim(regexp_replace(telefone, '[^0-9]', '', 'g'), '0') AS digits FROM ${people}) AS person
ANTI JOIN refusal AS by_tax_id ON by_tax_id.cpf_key = person.cpf_key
ANTI JOIN refusal AS by_number ON by_number.dial_number = if(length(digits) > 11, digits, '55' || digits)
WHERE tipo = 'TITULAR' AND usable AND id IN (SELECT id FROM ${eligible_non_users})
