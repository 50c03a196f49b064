-- uses: holding_weights, security_master
SELECT w.portfolio_id, coalesce(m.sector, 'Other') AS sector, 100 * sum(w.weight) AS weight_pct, count(*) AS n_tickers
FROM holding_weights w LEFT JOIN security_master m USING (ticker)
GROUP BY w.portfolio_id, coalesce(m.sector, 'Other')
