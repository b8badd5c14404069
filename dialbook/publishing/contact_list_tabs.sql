SELECT TIPO, ID, CIDADE, NOME, place // 2000 + 1 AS tab_no, (place % 2000 + 2)::INT AS sheet_row
FROM (
    SELECT *, row_number() OVER (ORDER BY CIDADE NULLS LAST, NOME NULLS LAST, TIPO, ID) - 1 AS place
    FROM ${contact_list}
)
