-- The history rows that count as use of the service, copies included.
SELECT id, cliente_id, historico_conversa_tipo_assunto_id AS topic_id, data_conversa, data_conversa::DATE AS day
FROM historico_conversa
WHERE cliente_id IS NOT NULL AND topic_id IN (
    SELECT id FROM historico_conversa_tipo_assunto
    -- The ids of the service topics.
    WHERE id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27, 28, 29, 30, 33, 34, 36, 39,
                 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64, 65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
)
