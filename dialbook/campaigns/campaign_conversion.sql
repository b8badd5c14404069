WITH uses AS ${service_conversations},
calls AS (
    SELECT DISTINCT holder, day, outcome
    FROM ${sheet_entries}
    JOIN (SELECT cpf_key, min(id) AS holder FROM ${people} WHERE tipo = 'TITULAR' GROUP BY ALL) USING (cpf_key)
    WHERE day IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (FROM uses WHERE cliente_id = holder AND uses.day - calls.day BETWEEN 1 AND 30) AS followed,
           EXISTS (FROM uses WHERE cliente_id = holder AND uses.day <= calls.day) AS preceded
    FROM calls
)
SELECT date_trunc('month', day)::DATE AS call_month, outcome, count(*) AS calls,
       count(*) FILTER (followed) AS converted, count(*) FILTER (followed AND NOT preceded) AS first_uses,
       converted / count(*) AS conversion_rate
FROM judged
GROUP BY call_month, outcome
