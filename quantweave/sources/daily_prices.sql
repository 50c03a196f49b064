WITH q AS (
  SELECT upper(trim(ticker)) AS ticker, trim(ticker) AS raw_trim, trade_date, as_of,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM quotes
),
valid AS (
  SELECT * FROM q
  WHERE raw_trim <> '' AND close IS NOT NULL AND close > 0 AND (adj_close IS NULL OR adj_close > 0)
),
cur AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
                             ORDER BY as_of DESC, close DESC, adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
flag AS (
  SELECT *, bool_or(adj_close IS NOT NULL) OVER (PARTITION BY ticker) AS adjusted FROM cur
)
SELECT ticker, trade_date AS date,
       CASE WHEN adjusted THEN adj_close ELSE close END AS price,
       close, adj_close, volume, as_of
FROM flag
WHERE CASE WHEN adjusted THEN adj_close ELSE close END IS NOT NULL
