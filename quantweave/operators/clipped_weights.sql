WITH r AS (
  SELECT DISTINCT portfolio_id, strategy, rebalance_date, ticker AS raw_ticker, weight FROM rebalances
),
n AS (
  SELECT portfolio_id, strategy, rebalance_date, upper(trim(raw_ticker)) AS ticker, sum(weight) AS weight
  FROM r GROUP BY ALL
),
c AS (
  SELECT n.*, least(greatest(n.weight, coalesce(p.min_weight, 0.01)), coalesce(p.max_weight, 0.25)) AS c
  FROM n LEFT JOIN portfolios p USING (portfolio_id)
)
SELECT portfolio_id, strategy, rebalance_date, ticker,
       c / sum(c) OVER (PARTITION BY portfolio_id, strategy, rebalance_date) AS weight
FROM c
