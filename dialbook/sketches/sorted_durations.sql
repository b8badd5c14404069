SELECT topic_id, list(duracao_segundos ORDER BY duracao_segundos) AS lengths
FROM ${distinct_conversations}
WHERE duracao_segundos > 0
GROUP BY topic_id
