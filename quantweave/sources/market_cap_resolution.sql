-- uses: current_positions, security_master
SELECT t.ticker, coalesce(m.market_cap_resolved, 5e11) AS market_cap,
       CASE WHEN m.ticker IS NULL THEN 'default' ELSE 'master' END AS source
FROM (SELECT DISTINCT ticker FROM current_positions) t
LEFT JOIN security_master m USING (ticker)
