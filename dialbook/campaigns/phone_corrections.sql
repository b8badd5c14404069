WITH decided AS (
    SELECT cpf_key, dial_number, call_day, outcome = 'NUMERO ERRADO' AS wrong
    FROM ${noted_calls}
    WHERE outcome IN ('ATENDEU', 'AGENDOU', 'NUMERO ERRADO') AND cpf_key || dial_number || call_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cpf_key, dial_number ORDER BY call_day DESC, wrong DESC) = 1
),
best AS (
    FROM decided WHERE NOT wrong
    QUALIFY row_number() OVER (PARTITION BY cpf_key ORDER BY call_day DESC, dial_number) = 1
),
person AS (
    SELECT tipo, id, cpf_key, ltrim(regexp_replace(telefone, '[^0-9]', '', 'g'), '0') AS digits,
           if(length(digits) > 11, digits, '55' || digits) AS in_full,
           CASE WHEN usable AND regexp_full_match(in_full, '55(..9.{8}|..[2-5].{7})') THEN in_full END AS old_number
    FROM ${people}
)
SELECT tipo, id,
       CASE WHEN old_number IS NULL THEN 'fill' WHEN best.dial_number IS NULL THEN 'clear' ELSE 'replace' END AS action,
       old_number, best.dial_number AS new_number, best.call_day AS confirmed_on
FROM person
LEFT JOIN best ON best.cpf_key = person.cpf_key
LEFT JOIN decided AS own ON own.cpf_key = person.cpf_key AND own.dial_number = old_number
WHERE own.wrong OR (old_number IS NULL AND best.dial_number IS NOT NULL)
