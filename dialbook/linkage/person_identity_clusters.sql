WITH RECURSIVE record AS (
    SELECT (tipo = 'DEPENDENTE', id) AS node, tipo, id, cpf_key, nullif(data_nascimento, DATE '1900-01-01') AS birth,
           if(usable, telefone, NULL) AS phone, if(email LIKE '%@%', lower(trim(email, ' ')), NULL) AS mail,
           count(*) OVER (PARTITION BY phone) AS phone_sharers, count(*) OVER (PARTITION BY mail) AS mail_sharers
    FROM ${people}
),
link(here, there) AS (
    SELECT a.node, b.node FROM record AS a JOIN record AS b USING (cpf_key)
    UNION SELECT a.node, b.node FROM record AS a JOIN record AS b USING (birth, phone) WHERE a.phone_sharers <= 50
    UNION SELECT a.node, b.node FROM record AS a JOIN record AS b USING (birth, mail) WHERE a.mail_sharers <= 50
),
reach(tipo, id, here) AS (
    SELECT tipo, id, node FROM record UNION SELECT tipo, id, there FROM reach JOIN link USING (here)
)
SELECT tipo, id, if(min(here)[1], 'DEPENDENTE', 'TITULAR') AS root_tipo, min(here)[2] AS root_id,
       count(*) AS cluster_size
FROM reach
GROUP BY tipo, id
