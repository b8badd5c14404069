SELECT TIPO, ID, TELEFONE,
       CASE WHEN regexp_full_match(national_number, '..9.{8}') THEN 'mobile'
            WHEN regexp_full_match(national_number, '..[2-5].{7}') THEN 'landline'
            ELSE 'invalid' END AS line_type,
       if(line_type = 'invalid', NULL, '55' || national_number) AS dial_number
FROM (
    SELECT *, ltrim(regexp_replace(TELEFONE, '[^0-9]', '', 'g'), '0') AS digits,
           if(length(digits) IN (12, 13) AND digits LIKE '55%', digits[3:], digits) AS national_number
    FROM ${contact_list}
)
