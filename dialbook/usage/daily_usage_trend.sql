WITH used AS (SELECT DISTINCT * FROM ${service_conversations})
SELECT usage_day, count(*) FILTER (day = usage_day) AS conversations,
       count(DISTINCT cliente_id) FILTER (day = usage_day) AS holders,
       count(*) FILTER (day > usage_day - 7) / 7 AS mean_7_days, count(DISTINCT cliente_id) AS holders_30_days
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS usage_day FROM used)
LEFT JOIN used ON day BETWEEN usage_day - 29 AND usage_day
GROUP BY usage_day
