-- uses: net_of_cost_equity_curves
WITH r AS (
  SELECT portfolio_id, strategy, date,
         coalesce(value / lag(value) OVER (PARTITION BY portfolio_id, strategy ORDER BY date) - 1, 0) AS r
  FROM net_of_cost_equity_curves
),
y AS (
  SELECT portfolio_id, strategy, CAST(year(date) AS INTEGER) AS year, 100 * (product(1 + r) - 1) AS year_return_pct
  FROM r GROUP BY ALL
)
SELECT y.portfolio_id, y.strategy, y.year, y.year_return_pct, y.year_return_pct - m.year_return_pct AS excess_pct
FROM y LEFT JOIN y m ON m.portfolio_id = y.portfolio_id AND m.year = y.year AND m.strategy = 'market'
