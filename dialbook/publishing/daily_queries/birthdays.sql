-- The holders whose birthday falls in this month, with their tenure and the price that they pay.
SELECT HOLDER.ID, HOLDER.NOME, DATA_NASCIMENTO, DATA_INICIO_PLANO,
       datediff(:as_of, DATA_INICIO_PLANO) AS DIAS_CASA,
       CASE FORMA_PAGAMENTO_ID
           WHEN 13 THEN coalesce(nullif(VALOR_DESCONTO_CARTAO_CREDITO, 0), MENSALIDADE_CARTAO_CREDITO)
           WHEN 14 THEN coalesce(nullif(VALOR_DESCONTO_CARNE, 0), MENSALIDADE_CARNE)
       END AS DESCONTO_VALOR
FROM CLIENTES AS HOLDER
LEFT JOIN PLANOS ON PLANOS.ID = HOLDER.PLANO_ID
WHERE month(DATA_NASCIMENTO) = month(:as_of); -- eligible or not
