-- Each conversation once.
SELECT DISTINCT * RENAME (historico_conversa_tipo_assunto_id AS topic_id) FROM historico_conversa
