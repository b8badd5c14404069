-- Holders without an id. There should be nobody, so this tab appears only if the source is damaged.
SELECT ID, NOME FROM CLIENTES WHERE ID IS NULL
