SELECT id AS campanha_id,
       count(*) FILTER (called) AS contact_entries, count(*) FILTER (called AND used) AS contact_uses,
       count(*) FILTER (NOT called) AS control_entries, count(*) FILTER (NOT called AND used) AS control_uses,
       contact_uses / nullif(contact_entries, 0) - control_uses / nullif(control_entries, 0) AS lift,
       1.96 * sqrt(var_pop(used::INT) FILTER (called) / contact_entries
                   + var_pop(used::INT) FILTER (NOT called) / control_entries) AS margin
FROM campanhas LEFT JOIN ${campaign_entries} AS entry ON entry.campanha_id = id
WHERE campanhas.data_fim < DATE '2025-02-28'
GROUP BY id
