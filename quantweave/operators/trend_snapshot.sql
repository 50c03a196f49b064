-- uses: daily_prices
WITH d AS (SELECT max(date) AS d FROM daily_prices),
r AS (
  SELECT ticker, date, price, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk
  FROM daily_prices, d WHERE date <= d.d
)
SELECT ticker, max(date) AS last_date, arg_max(price, date) AS last_price, avg(price) AS ma_50,
       arg_max(price, date) > avg(price) AS trend_up
FROM r WHERE rk <= 50 GROUP BY ticker HAVING count(*) >= 50
