-- uses: current_positions, daily_returns, _rebalance_calendar
WITH s AS (
  SELECT w.window_id, r.ticker, 252 * avg(r.ret) AS m
  FROM daily_returns r JOIN _rebalance_calendar w ON r.date >= w.train_start AND r.date <= w.rebalance_date
  WHERE r.ret IS NOT NULL GROUP BY ALL
)
SELECT p.portfolio_id, w.window_id, p.ticker, coalesce(s.m, 0.08) AS prior
FROM current_positions p CROSS JOIN _rebalance_calendar w
LEFT JOIN s ON s.window_id = w.window_id AND s.ticker = p.ticker
