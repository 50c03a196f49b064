-- uses: daily_prices
SELECT * FROM (
  SELECT ticker, date, price,
    lag(price, 1) OVER w AS lag_1, lag(price, 2) OVER w AS lag_2, lag(price, 3) OVER w AS lag_3,
    lag(price, 4) OVER w AS lag_4, lag(price, 5) OVER w AS lag_5
  FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
) WHERE lag_5 IS NOT NULL
