WITH talk AS (
    SELECT cliente_id, lower(trim(canal, ' ')) AS channel, greatest(hour(data_conversa) // 6, 1) AS part, data_conversa
    FROM ${distinct_conversations}
)
SELECT id, (SELECT count(*) FROM talk WHERE cliente_id = id) AS conversations,
       (SELECT channel FROM talk WHERE cliente_id = id AND channel <> ''
        GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1) AS channel,
       (SELECT ['morning', 'afternoon', 'evening'][part] FROM talk WHERE cliente_id = id AND data_conversa IS NOT NULL
        GROUP BY part ORDER BY count(*) DESC, part LIMIT 1) AS day_part
FROM ${eligible_holder_rows}
