SELECT id, plano_id, count(*) OVER (PARTITION BY plano_id) AS stratum_size, stratum_size // 10 AS control_size
FROM ${eligible_non_users} JOIN clientes USING (id)
