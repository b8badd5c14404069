WITH holder AS (
    SELECT list(DISTINCT date_trunc('month', data_conversa)) AS months
    FROM ${service_conversations} WHERE day IS NOT NULL GROUP BY cliente_id
),
calendar AS (
    SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH)) AS month
    FROM holder
),
state AS (
    SELECT month, list_contains(months, month) AS now, list_contains(months, month - INTERVAL 1 MONTH) AS last_month,
           month = list_min(months) AS first_time
    FROM calendar JOIN holder ON month >= list_min(months)
)
SELECT month::DATE AS usage_month, count(*) FILTER (now) AS active_users, count(*) FILTER (first_time) AS new_users,
       count(*) FILTER (now AND last_month) AS retained_users,
       active_users - new_users - retained_users AS returning_users,
       count(*) FILTER (last_month AND NOT now) AS lost_users
FROM state
GROUP BY month
