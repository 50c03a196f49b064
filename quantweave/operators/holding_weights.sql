-- uses: current_positions
SELECT portfolio_id, ticker, amount, amount / sum(amount) OVER (PARTITION BY portfolio_id) AS weight
FROM current_positions
