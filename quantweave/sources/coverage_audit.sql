-- uses: current_positions, daily_prices
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM daily_prices),
c AS (SELECT ticker, count(*) AS n FROM daily_prices, b WHERE date BETWEEN b.lo AND b.hi GROUP BY ticker)
SELECT p.portfolio_id, p.ticker, coalesce(c.n, 0) AS n_prices,
       CASE WHEN coalesce(c.n, 0) >= 10 THEN 'ok' ELSE 'insufficient' END AS status
FROM current_positions p LEFT JOIN c USING (ticker)
