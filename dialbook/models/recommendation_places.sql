WITH early AS (FROM ${service_conversations} WHERE day < '2024-12-01')
SELECT cliente_id, unnest(generate_series(1, least(3, untried))) AS place
FROM (
    SELECT cliente_id, (SELECT count(DISTINCT topic_id) FROM early) - count(DISTINCT topic_id) AS untried
    FROM early
    GROUP BY cliente_id
)
