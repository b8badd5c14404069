SELECT *, reachable / people AS reach_rate,
       non_users / nullif(sum(non_users) OVER (PARTITION BY cidade), 0) AS city_share,
       rank() OVER (PARTITION BY cidade ORDER BY non_users DESC)::INT AS city_rank
FROM (
    SELECT cidade, bairro, count(*) AS people, count(*) FILTER (usable) AS reachable,
           count(*) FILTER (usable AND qtd IS NULL) AS non_users
    FROM ${people}
    LEFT JOIN ${usage_counts} USING (cliente_id)
    JOIN ${eligible_holder_rows} AS holder ON holder.id = cliente_id
    LEFT JOIN ${address_clean} AS address ON address.id = endereco_id
    GROUP BY cidade, bairro
)
