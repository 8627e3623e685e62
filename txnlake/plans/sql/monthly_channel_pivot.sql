WITH
-- include: fact
SELECT CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month,
       coalesce(sum(amount) FILTER (WHERE channel = 'PIX'), 0) AS pix,
       coalesce(sum(amount) FILTER (WHERE channel = 'CARTAO'), 0) AS cartao,
       coalesce(sum(amount) FILTER (WHERE channel = 'TED'), 0) AS ted,
       coalesce(sum(amount) FILTER (WHERE channel = 'BOLETO'), 0) AS boleto,
       coalesce(sum(amount) FILTER (WHERE channel = 'APP'), 0) AS app,
       coalesce(sum(amount) FILTER (WHERE channel = 'ATM'), 0) AS atm,
       coalesce(sum(amount) FILTER (WHERE channel = 'AGENCIA'), 0) AS agencia,
       coalesce(sum(amount) FILTER (WHERE channel IS NULL
           OR channel NOT IN ('PIX', 'CARTAO', 'TED', 'BOLETO', 'APP', 'ATM', 'AGENCIA')), 0) AS other_channel
FROM fact GROUP BY ALL
