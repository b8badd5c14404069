WITH RECURSIVE link AS ${holder_links},
nearest(id, hops, nearest_user_id) USING KEY (id) AS (
    SELECT cliente_id, 0, cliente_id FROM ${usage_counts}
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_user_id)
    FROM nearest JOIN link ON here = id
    WHERE there NOT IN (SELECT id FROM recurring.nearest)
    GROUP BY there
)
SELECT id, hops, nearest_user_id FROM clientes LEFT JOIN nearest USING (id) WHERE hops IS DISTINCT FROM 0
