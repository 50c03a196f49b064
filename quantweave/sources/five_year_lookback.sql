-- uses: daily_prices
WITH a AS (SELECT max(date) + 1 AS as_of FROM daily_prices)
SELECT ticker, date, price FROM daily_prices, a
WHERE date >= a.as_of - 1825 AND date < a.as_of
