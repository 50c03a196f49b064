-- uses: daily_returns
SELECT ticker, CAST(year(date) AS INTEGER) AS year, product(1 + ret) - 1 AS year_return
FROM daily_returns WHERE ret IS NOT NULL GROUP BY ticker, year(date)
