SELECT holder.id, count(*) FILTER (age < 30) AS uses_30, count(*) FILTER (age < 90) AS uses_90,
       count(*) FILTER (age < 365) AS uses_365, max(data_conversa) AS last_use,
       first(topic_id ORDER BY data_conversa DESC, used.id DESC) AS last_topic_id, min(age)::INT AS days_since,
       CASE WHEN days_since IS NULL THEN 'never' WHEN days_since < 90 THEN 'active' ELSE 'lapsed' END AS state
FROM ${eligible_holder_rows} AS holder
LEFT JOIN (SELECT DISTINCT *, DATE '2025-02-28' - day AS age FROM ${service_conversations}) AS used
    ON cliente_id = holder.id AND age >= 0
GROUP BY holder.id
