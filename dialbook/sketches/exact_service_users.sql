SELECT period, count(*) AS deliveries, count(DISTINCT cliente_id) AS users
FROM (
    SELECT cliente_id, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
    FROM ${service_conversations}
    WHERE day IS NOT NULL
)
GROUP BY period
