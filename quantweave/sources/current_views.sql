-- uses: daily_prices
WITH d AS (SELECT max(date) AS d FROM daily_prices)
SELECT ticker, view_id, as_of, view, confidence, trend_up FROM (
  SELECT upper(trim(ticker)) AS ticker, view_id, as_of, view, confidence, trend_up, submitted_at
  FROM analyst_views, d
  WHERE view IS NOT NULL AND NOT isnan(view) AND confidence IS NOT NULL
    AND confidence >= 0 AND confidence <= 1
    AND as_of <= d.d AND CAST(timezone('UTC', submitted_at) AS DATE) <= d.d
)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY as_of DESC, submitted_at DESC, view_id DESC) = 1
