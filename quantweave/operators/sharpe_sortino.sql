-- uses: daily_returns
WITH e AS (SELECT ticker, ret - 0.04 / 252 AS e FROM daily_returns WHERE ret IS NOT NULL),
a AS (SELECT ticker, avg(e) AS m, stddev_pop(e) AS s, stddev_pop(least(e, 0)) AS d FROM e GROUP BY ticker)
SELECT ticker,
       CASE WHEN s < 1e-12 THEN 0 ELSE 252 * m / (sqrt(252) * s) END AS sharpe,
       CASE WHEN d < 1e-12 THEN 0 ELSE 252 * m / (sqrt(252) * d) END AS sortino
FROM a
