SELECT from_topic_id, to_topic_id, count(*) AS transitions, count(DISTINCT cliente_id) AS holders,
       count(*) / sum(count(*)) OVER (PARTITION BY from_topic_id) AS share, avg(gap) / 1e6 AS mean_gap_seconds
FROM (
    SELECT cliente_id, topic_id AS from_topic_id, lead(topic_id) OVER holder AS to_topic_id,
           epoch_us(lead(data_conversa) OVER holder) - epoch_us(data_conversa) AS gap
    FROM ${distinct_conversations}
    WHERE cliente_id IS NOT NULL AND data_conversa IS NOT NULL AND topic_id IS NOT NULL
    WINDOW holder AS (PARTITION BY cliente_id ORDER BY data_conversa, id)
)
WHERE to_topic_id IS NOT NULL
GROUP BY from_topic_id, to_topic_id
