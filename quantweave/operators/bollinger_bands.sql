-- uses: daily_prices
WITH a AS (
  SELECT ticker, date, price, count(*) OVER w AS n, avg(price) OVER w AS m, stddev_samp(price) OVER w AS s
  FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date,
  CASE WHEN n = 20 THEN m + 2 * s END AS bb_upper,
  CASE WHEN n = 20 THEN m - 2 * s END AS bb_lower,
  CASE WHEN n = 20 THEN ((m + 2 * s) - (m - 2 * s)) / m END AS bb_width,
  CASE WHEN n = 20 AND s > abs(m) * 1e-12 THEN (price - (m - 2 * s)) / ((m + 2 * s) - (m - 2 * s)) END AS bb_position
FROM a
