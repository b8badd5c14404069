SELECT cliente_id, min(data_conversa) AS session_start, max(data_conversa) AS session_end,
       count(*) AS conversations, min(id) AS first_id
FROM (
    SELECT *, count(*) FILTER (data_conversa > previous + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY cliente_id ORDER BY data_conversa) AS session
    FROM (
        SELECT *, lag(data_conversa) OVER (PARTITION BY cliente_id ORDER BY data_conversa) AS previous
        FROM ${distinct_conversations}
        WHERE cliente_id IS NOT NULL AND data_conversa IS NOT NULL
    )
)
GROUP BY cliente_id, session
