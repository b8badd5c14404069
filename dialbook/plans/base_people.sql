FROM (
    SELECT tipo, person.id, cliente_id, data_inicio_plano, person.data_nascimento, person.idade, person.nome,
           person.genero, telefone_raw, person.cpf, person.email, cep, bairro, cidade, status, forma_pagamento,
           plano, holder.forma_pagamento_id, COLUMNS('^mensalidade_'), COLUMNS('^valor_desconto_'), tipo_contrato
    FROM ${people} AS person
    JOIN ${eligible_holders} AS holder ON holder.id = cliente_id
    JOIN clientes ON clientes.id = cliente_id
) AS base(TIPO, ID, CLIENTE_ID, DATA_INICIO_PLANO, DATA_NASCIMENTO, IDADE, NOME, GENERO, TELEFONE_RAW, CPF, EMAIL,
          CEP, BAIRRO, CIDADE, STATUS, FORMA_PAGAMENTO, PLANO, FORMA_PAGAMENTO_ID, MENSALIDADE_CARNE,
          MENSALIDADE_CARTAO_CREDITO, VALOR_DESCONTO_CARNE, VALOR_DESCONTO_CARTAO_CREDITO, TIPO_CONTRATO)
