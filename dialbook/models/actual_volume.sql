WITH dated AS (
    SELECT id, lower(trim(coalesce(canal, ''), ' ')) AS channel, data_conversa::DATE AS forecast_day
    FROM ${distinct_conversations}
)
SELECT channel, forecast_day, count(id) AS actual
FROM (
    SELECT DISTINCT channel, DATE '2025-02-01' + unnest(range(28))::INT AS forecast_day
    FROM dated
    WHERE dated.forecast_day < '2025-02-01'
)
LEFT JOIN dated USING (channel, forecast_day)
GROUP BY ALL
