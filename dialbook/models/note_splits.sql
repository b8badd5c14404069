SELECT note.id, topic.id AS topic_id,
       CASE WHEN topic.id IS NULL THEN 'unlabelled' WHEN data_conversa < '2024-12-01' THEN 'train' ELSE 'test' END
           AS split
FROM ${distinct_conversations} AS note
LEFT JOIN historico_conversa_tipo_assunto AS topic ON topic.id = note.topic_id
WHERE trim(descricao, ' ') <> ''
