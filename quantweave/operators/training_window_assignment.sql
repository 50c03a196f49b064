-- uses: daily_prices, _rebalance_calendar
SELECT w.window_id, p.ticker, p.date, p.price
FROM daily_prices p JOIN _rebalance_calendar w ON p.date >= w.train_start AND p.date <= w.rebalance_date
