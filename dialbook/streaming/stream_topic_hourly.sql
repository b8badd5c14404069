SELECT date_trunc('hour', data_conversa) AS hour_start, topic_id, count(*) AS conversations,
       count(*) FILTER (data_registro > data_conversa + INTERVAL 24 HOURS) AS late,
       coalesce(sum(duracao_segundos) FILTER (duracao_segundos > 0), 0)::BIGINT AS total_seconds
FROM ${distinct_conversations}
WHERE data_conversa IS NOT NULL
GROUP BY ALL
