-- uses: holding_weights, security_master
WITH s AS (
  SELECT w.portfolio_id, coalesce(m.sector, 'Other') AS sector, w.ticker, w.weight
  FROM holding_weights w LEFT JOIN security_master m USING (ticker)
)
SELECT portfolio_id, 'ticker' AS level, sector, ticker, 100 * weight AS weight_pct, 1 AS n_tickers FROM s
UNION ALL
SELECT portfolio_id, 'sector', sector, NULL, 100 * sum(weight), count(*) FROM s GROUP BY portfolio_id, sector
UNION ALL
SELECT portfolio_id, 'total', NULL, NULL, 100 * sum(weight), count(*) FROM s GROUP BY portfolio_id
