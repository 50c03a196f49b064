SELECT portfolio_id, ticker, amount, recorded_at FROM (
  SELECT portfolio_id, upper(trim(ticker)) AS ticker, amount, recorded_at
  FROM holdings WHERE amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, upper(trim(ticker)) ORDER BY recorded_at DESC, amount DESC) = 1
) WHERE amount > 0
