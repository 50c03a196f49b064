-- uses: current_positions, daily_returns
WITH m AS (SELECT portfolio_id, ticker, count(*) OVER (PARTITION BY portfolio_id) AS n FROM current_positions),
j AS (
  SELECT m.portfolio_id, r.date, m.ticker, r.ret, m.n
  FROM m JOIN daily_returns r ON r.ticker = m.ticker AND r.ret IS NOT NULL
)
SELECT portfolio_id, date, ticker, ret FROM j
QUALIFY count(*) OVER (PARTITION BY portfolio_id, date) = n
