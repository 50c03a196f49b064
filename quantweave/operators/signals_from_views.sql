-- uses: daily_prices, current_views
WITH d AS (SELECT max(date) AS d FROM daily_prices),
r AS (
  SELECT ticker, date, price, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk
  FROM daily_prices, d WHERE date <= d.d AND date >= d.d + 1 - 1825
),
t AS (
  SELECT ticker, arg_max(price, date) AS last_price, avg(price) AS ma_50, arg_max(price, date) > avg(price) AS trend_up
  FROM r WHERE rk <= 50 GROUP BY ticker HAVING count(*) >= 50
)
SELECT t.ticker, round(t.last_price, 2) AS last_price, round(t.ma_50, 2) AS ma_50, t.trend_up,
       round(100 * v.view, 2) AS forecast_pct, round(v.confidence, 2) AS confidence,
       CASE WHEN t.trend_up AND v.view > 0.15 THEN 'Strong Buy'
            WHEN t.trend_up AND v.view > 0.05 THEN 'Buy'
            WHEN t.trend_up AND v.view < -0.05 THEN 'Sell'
            WHEN NOT t.trend_up AND v.view < -0.15 THEN 'Strong Sell'
            WHEN NOT t.trend_up AND v.view < -0.05 THEN 'Sell'
            ELSE 'Hold' END AS action
FROM t JOIN current_views v USING (ticker)
