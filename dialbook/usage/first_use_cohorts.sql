SELECT date_trunc('month', data_inicio_plano)::DATE AS cohort_month, count(*) AS holders, count(wait) AS users,
       count(*) FILTER (wait <= 30) AS within_30, count(*) FILTER (wait <= 90) AS within_90,
       median(wait::DOUBLE) AS median_wait_days
FROM (
    SELECT data_inicio_plano,
           (SELECT min(day) FROM ${service_conversations}
            WHERE cliente_id = clientes.id AND day >= data_inicio_plano) - data_inicio_plano AS wait
    FROM clientes
    WHERE data_inicio_plano >= (SELECT min(data_conversa)::DATE FROM historico_conversa)
)
GROUP BY cohort_month
