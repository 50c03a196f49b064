-- uses: daily_returns
SELECT ticker, date,
       CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER (PARTITION BY ticker ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS growth
FROM daily_returns
