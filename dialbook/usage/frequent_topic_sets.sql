WITH RECURSIVE item AS (SELECT DISTINCT cliente_id, topic_id FROM ${service_conversations}),
baskets AS (SELECT count(DISTINCT cliente_id) FROM item),
contained(cliente_id, topic_ids) AS (
    SELECT cliente_id, [topic_id] FROM item
    UNION ALL
    SELECT cliente_id, list_append(topic_ids, topic_id)
    FROM contained JOIN item USING (cliente_id)
    WHERE topic_id > topic_ids[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY topic_ids, topic_id) >= greatest(500, (FROM baskets))
)
SELECT topic_ids, len(topic_ids)::INT AS set_size, count(*) AS holders, count(*) / (FROM baskets) AS support
FROM contained
WHERE len(topic_ids) >= 2
GROUP BY topic_ids
