-- uses: holding_weights, daily_returns
WITH w AS (SELECT portfolio_id, ticker, weight, count(*) OVER (PARTITION BY portfolio_id) AS n FROM holding_weights)
SELECT w.portfolio_id, r.date, sum(w.weight * r.ret) AS port_ret
FROM w JOIN daily_returns r ON r.ticker = w.ticker AND r.ret IS NOT NULL
GROUP BY w.portfolio_id, r.date HAVING count(*) = any_value(w.n)
