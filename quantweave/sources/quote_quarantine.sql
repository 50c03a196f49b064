WITH q AS (
  SELECT ticker, trade_date, as_of,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         source
  FROM quotes
)
SELECT ticker, trade_date, as_of, close, adj_close, source,
       CASE WHEN trim(ticker) = '' THEN 'empty_ticker'
            WHEN close IS NULL THEN 'missing_close'
            WHEN close <= 0 THEN 'non_positive_close'
            WHEN adj_close <= 0 THEN 'non_positive_adj_close' END AS reason
FROM q
WHERE trim(ticker) = '' OR close IS NULL OR close <= 0 OR adj_close <= 0
