SELECT portfolio_id, strategy, rebalance_date, upper(trim(ticker)) AS ticker, sum(weight) AS weight
FROM (SELECT DISTINCT * FROM rebalances) GROUP BY ALL
