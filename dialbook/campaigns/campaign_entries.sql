-- Each holder's first entry in each known campaign.
SELECT campanha_id, cliente_id, data_inicio, data_fim, upper(trim(grupo, ' ')) = 'CONTATO' AS called,
       coalesce(data_uso BETWEEN data_inicio AND data_fim, false) AS used
FROM campanha_participantes AS entry JOIN campanhas ON campanhas.id = campanha_id
WHERE cliente_id IS NOT NULL AND upper(trim(grupo, ' ')) IN ('CONTATO', 'CONTROLE')
QUALIFY row_number() OVER (PARTITION BY campanha_id, cliente_id ORDER BY entry.id) = 1
