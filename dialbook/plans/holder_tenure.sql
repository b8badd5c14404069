SELECT id, dias_casa,
       coalesce(CASE
           WHEN dias_casa > 360 THEN replace(format('{:,}', (dias_casa + 29) // 360), ',', '.') || ' Anos'
           WHEN dias_casa > 30 THEN (dias_casa + 29) // 30 || ' Meses'
           WHEN dias_casa > 1 THEN dias_casa || ' Dias'
           WHEN dias_casa <= 1 THEN '1 Dia'
       END, ' Meses') AS tempo_de_casa
FROM (SELECT id, (DATE '2025-02-28' - data_inicio_plano)::INT AS dias_casa FROM clientes)
