-- uses: current_positions
SELECT portfolio_id, ticker, 1.0 / count(*) OVER (PARTITION BY portfolio_id) AS weight FROM current_positions
