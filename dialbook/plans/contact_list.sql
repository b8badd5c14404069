SELECT base.TIPO, base.ID, DATA_INICIO_PLANO, base.DATA_NASCIMENTO, base.IDADE, faixa_etaria AS FAIXA_ETARIA,
       NOME, GENERO, telefone AS TELEFONE, CPF, EMAIL,
       address.cep AS CEP, address.bairro AS BAIRRO, address.cidade AS CIDADE,
       STATUS, FORMA_PAGAMENTO, PLANO, tempo_de_casa AS TEMPO_DE_CASA,
       desconto_valor AS DESCONTO_VALOR, price.tipo_contrato AS TIPO_CONTRATO, uso AS USO
FROM ${base_people} AS base
JOIN ${phone_clean} AS phone USING (tipo, id)
JOIN ${person_ages} AS age USING (tipo, id)
JOIN ${usage_flags} AS flag USING (tipo, id)
JOIN ${holder_tenure} AS tenure ON tenure.id = base.CLIENTE_ID
JOIN ${effective_price} AS price ON price.id = base.CLIENTE_ID
JOIN (SELECT id, endereco_id FROM clientes) AS holder ON holder.id = base.CLIENTE_ID
LEFT JOIN ${address_clean} AS address ON address.id = endereco_id
WHERE usable
