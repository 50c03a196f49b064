-- uses: daily_prices
WITH r AS (
  SELECT ticker, date, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM daily_prices
)
SELECT ticker, date,
  CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS volatility_10,
  CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 END AS volatility_20
FROM r
WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
