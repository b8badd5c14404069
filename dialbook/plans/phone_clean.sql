SELECT tipo, id, cliente_id, telefone, usable FROM ${people}
