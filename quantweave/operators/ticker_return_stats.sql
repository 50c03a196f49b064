-- uses: daily_prices, daily_returns
WITH r AS (
  SELECT ticker, count(*) AS n, 252 * avg(ret) AS m, sqrt(252) * stddev_pop(ret) AS v
  FROM daily_returns WHERE ret IS NOT NULL GROUP BY ticker
),
p AS (SELECT ticker, arg_max(price, date) / arg_min(price, date) - 1 AS total_return FROM daily_prices GROUP BY ticker)
SELECT p.ticker, coalesce(r.n, 0) AS n_returns, r.m AS annual_mean, r.v AS annual_vol, p.total_return
FROM p LEFT JOIN r USING (ticker)
