-- uses: daily_prices
SELECT ticker, date, price,
  CASE WHEN count(*) OVER w5 = 5 THEN avg(price) OVER w5 END AS ma_5,
  CASE WHEN count(*) OVER w10 = 10 THEN avg(price) OVER w10 END AS ma_10,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(price) OVER w20 END AS ma_20,
  CASE WHEN count(*) OVER w50 = 50 THEN avg(price) OVER w50 END AS ma_50
FROM daily_prices
WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
