-- uses: drawdown_series
SELECT ticker, min(drawdown) AS max_drawdown, arg_min(date, (drawdown, date)) AS trough_date
FROM drawdown_series GROUP BY ticker
