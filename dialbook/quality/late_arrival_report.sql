SELECT data_conversa::DATE AS conversation_day, count(*) AS deliveries, count(DISTINCT id) AS conversations,
       count(DISTINCT id) FILTER (delay < 0) AS early, count(DISTINCT id) FILTER (delay > 86400) AS over_1_day,
       count(DISTINCT id) FILTER (delay > 604800) AS over_7_days, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(data_registro) - epoch_us(data_conversa)) / 1e6 AS delay FROM historico_conversa)
GROUP BY conversation_day
