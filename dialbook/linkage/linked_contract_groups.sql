WITH RECURSIVE link AS ${holder_links},
reach(id, here) AS (SELECT id, id FROM clientes UNION SELECT id, there FROM reach JOIN link USING (here))
SELECT id, min(here) AS group_id, count(*) AS group_holders, sum(people)::BIGINT AS group_people
FROM reach JOIN (SELECT cliente_id AS here, count(*) AS people FROM ${people} GROUP BY ALL) USING (here)
GROUP BY id
