-- Every dependent beside their holder, if there is one. Both sides are plain scans, so adaptive
-- execution can split the join's partition for a holder with very many dependents.
SELECT dependent.id AS ID,
       dependent.nome AS NOME,
       dependent.data_nascimento AS DATA_NASCIMENTO,
       holder.nome AS TITULAR,
       holder.idade AS IDADE_TITULAR,
       holder.data_inicio_plano AS INICIO
FROM dependentes AS dependent
LEFT JOIN clientes AS holder ON holder.id = dependent.cliente_id
