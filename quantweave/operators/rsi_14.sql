-- uses: daily_prices
WITH d AS (
  SELECT ticker, date, coalesce(price - lag(price) OVER (PARTITION BY ticker ORDER BY date), 0) AS d FROM daily_prices
),
a AS (
  SELECT ticker, date,
         count(*) OVER w AS n, avg(greatest(d, 0)) OVER w AS g, avg(greatest(-d, 0)) OVER w AS l
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, CASE WHEN n = 14 AND l > 0 THEN 100 - 100 / (1 + g / l) END AS rsi FROM a
