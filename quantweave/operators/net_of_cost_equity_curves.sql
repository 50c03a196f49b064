-- uses: _clean_rebalances, holding_weights, daily_returns_ffill, daily_prices, weights_in_force
WITH cal AS (SELECT DISTINCT date FROM daily_prices),
d0 AS (SELECT portfolio_id, min(rebalance_date) AS d0 FROM _clean_rebalances GROUP BY ALL),
spine AS (SELECT d0.portfolio_id, c.date FROM d0 JOIN cal c ON c.date > d0.d0),
strat AS (SELECT * FROM (VALUES ('mv'), ('ml_mv')) t(strategy)),
snap AS (SELECT DISTINCT portfolio_id, strategy, rebalance_date FROM _clean_rebalances),
prevsnap AS (
  SELECT portfolio_id, strategy, rebalance_date,
         lag(rebalance_date) OVER (PARTITION BY portfolio_id, strategy ORDER BY rebalance_date) AS prev_date
  FROM snap
),
pairs AS (
  SELECT s.portfolio_id, s.strategy, s.rebalance_date, c.ticker, c.weight AS cur, 0.0 AS prev
  FROM prevsnap s JOIN _clean_rebalances c USING (portfolio_id, strategy, rebalance_date)
  UNION ALL
  SELECT s.portfolio_id, s.strategy, s.rebalance_date, c.ticker, 0.0, c.weight
  FROM prevsnap s JOIN _clean_rebalances c
    ON c.portfolio_id = s.portfolio_id AND c.strategy = s.strategy AND c.rebalance_date = s.prev_date
  UNION ALL
  SELECT s.portfolio_id, s.strategy, s.rebalance_date, h.ticker, 0.0, h.weight
  FROM prevsnap s JOIN holding_weights h USING (portfolio_id) WHERE s.prev_date IS NULL
),
turn AS (
  SELECT portfolio_id, strategy, rebalance_date, sum(d) AS turnover FROM (
    SELECT portfolio_id, strategy, rebalance_date, ticker, abs(sum(cur) - sum(prev)) AS d FROM pairs GROUP BY ALL
  ) GROUP BY ALL
),
firstday AS (SELECT portfolio_id, strategy, rebalance_date, min(date) AS first_date FROM weights_in_force GROUP BY ALL),
reb AS (
  SELECT w.portfolio_id, w.strategy, w.date, sum(w.weight * coalesce(r.ret, 0)) AS day_ret
  FROM weights_in_force w LEFT JOIN daily_returns_ffill r ON r.ticker = w.ticker AND r.date = w.date
  GROUP BY ALL
),
rebf AS (
  SELECT sp.portfolio_id, st.strategy, sp.date,
         (1 + coalesce(rb.day_ret, 0))
           * CASE WHEN t.turnover IS NOT NULL THEN 1 - t.turnover * coalesce(p.slippage, 0.001) ELSE 1 END AS factor
  FROM spine sp CROSS JOIN strat st
  LEFT JOIN reb rb ON rb.portfolio_id = sp.portfolio_id AND rb.strategy = st.strategy AND rb.date = sp.date
  LEFT JOIN firstday f ON f.portfolio_id = sp.portfolio_id AND f.strategy = st.strategy AND f.first_date = sp.date
  LEFT JOIN turn t ON t.portfolio_id = f.portfolio_id AND t.strategy = f.strategy AND t.rebalance_date = f.rebalance_date
  LEFT JOIN portfolios p ON p.portfolio_id = sp.portfolio_id
),
orig AS (
  SELECT sp.portfolio_id, 'original' AS strategy, sp.date,
         1 + coalesce(sum(h.weight * coalesce(r.ret, 0)), 0) AS factor
  FROM spine sp LEFT JOIN holding_weights h ON h.portfolio_id = sp.portfolio_id
  LEFT JOIN daily_returns_ffill r ON r.ticker = h.ticker AND r.date = sp.date
  GROUP BY ALL
),
mkt AS (
  SELECT sp.portfolio_id, 'market' AS strategy, sp.date, 1 + coalesce(r.ret, 0) AS factor
  FROM spine sp LEFT JOIN daily_returns_ffill r ON r.ticker = 'MKX' AND r.date = sp.date
),
starts AS (
  SELECT d0.portfolio_id, s.strategy, d0.d0 AS date, 1.0 AS factor
  FROM d0 CROSS JOIN (VALUES ('mv'), ('ml_mv'), ('original'), ('market')) s(strategy)
),
allf AS (
  SELECT portfolio_id, strategy, date, factor FROM rebf
  UNION ALL SELECT portfolio_id, strategy, date, factor FROM orig
  UNION ALL SELECT portfolio_id, strategy, date, factor FROM mkt
  UNION ALL SELECT portfolio_id, strategy, date, factor FROM starts
)
SELECT portfolio_id, strategy, date,
       product(factor) OVER (PARTITION BY portfolio_id, strategy ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM allf
