-- uses: holding_weights
WITH r AS (
  SELECT portfolio_id, strategy, rebalance_date, upper(trim(ticker)) AS ticker, sum(weight) AS weight
  FROM (SELECT DISTINCT * FROM rebalances) WHERE strategy IN ('mv', 'ml_mv') GROUP BY ALL
),
l AS (SELECT * FROM r QUALIFY rebalance_date = max(rebalance_date) OVER (PARTITION BY portfolio_id, strategy)),
a AS (
  SELECT portfolio_id, ticker, 'current' AS strategy, weight FROM holding_weights
  UNION ALL SELECT portfolio_id, ticker, strategy, weight FROM l
),
has AS (
  SELECT portfolio_id, bool_or(strategy = 'current') AS hc, bool_or(strategy = 'mv') AS hm, bool_or(strategy = 'ml_mv') AS hl
  FROM a GROUP BY portfolio_id
),
k AS (SELECT DISTINCT portfolio_id, ticker FROM a)
SELECT k.portfolio_id, k.ticker,
  CASE WHEN h.hc THEN coalesce((SELECT sum(weight) FROM a WHERE a.portfolio_id = k.portfolio_id AND a.ticker = k.ticker AND a.strategy = 'current'), 0) END AS current,
  CASE WHEN h.hm THEN coalesce((SELECT sum(weight) FROM a WHERE a.portfolio_id = k.portfolio_id AND a.ticker = k.ticker AND a.strategy = 'mv'), 0) END AS mv,
  CASE WHEN h.hl THEN coalesce((SELECT sum(weight) FROM a WHERE a.portfolio_id = k.portfolio_id AND a.ticker = k.ticker AND a.strategy = 'ml_mv'), 0) END AS ml_mv
FROM k JOIN has h USING (portfolio_id)
