SELECT id FROM ${eligible_holder_rows} ANTI JOIN ${usage_counts} ON id = cliente_id
