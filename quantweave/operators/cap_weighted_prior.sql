-- uses: current_positions, market_cap_resolution, daily_prices
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM daily_prices),
i AS (
  SELECT arg_max(price, date) / arg_min(price, date) - 1 AS idx
  FROM daily_prices, b WHERE ticker = 'MKX' AND date >= b.lo AND date <= b.hi
),
m AS (SELECT p.portfolio_id, p.ticker, c.market_cap FROM current_positions p JOIN market_cap_resolution c USING (ticker))
SELECT portfolio_id, ticker, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY portfolio_id) * i.idx AS prior
FROM m, i
