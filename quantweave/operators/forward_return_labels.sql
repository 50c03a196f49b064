-- uses: daily_prices
SELECT ticker, date, 5 AS horizon, lead(price, 5) OVER w / price - 1 AS label
FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
UNION ALL
SELECT ticker, date, 60 AS horizon, lead(price, 60) OVER w / price - 1 AS label
FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
