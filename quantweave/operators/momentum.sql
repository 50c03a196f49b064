-- uses: daily_prices
SELECT ticker, date,
  price / lag(price, 5) OVER w - 1 AS momentum_5,
  price / lag(price, 10) OVER w - 1 AS momentum_10,
  price / lag(price, 20) OVER w - 1 AS momentum_20
FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
