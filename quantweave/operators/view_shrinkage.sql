-- uses: daily_returns
WITH v AS (
  SELECT view_id, upper(trim(ticker)) AS ticker, as_of, view, confidence FROM analyst_views
  WHERE view IS NOT NULL AND NOT isnan(view) AND confidence IS NOT NULL AND confidence >= 0 AND confidence <= 1
),
p AS (
  SELECT v.view_id, avg(r.ret) AS m
  FROM v JOIN daily_returns r ON r.ticker = v.ticker AND r.ret IS NOT NULL
   AND r.date >= v.as_of - 1825 AND r.date < v.as_of
  GROUP BY v.view_id
),
s AS (
  SELECT v.view_id, v.ticker,
         CASE WHEN p.m IS NULL THEN 0.08 ELSE least(greatest(252 * p.m, -0.30), 0.30) END AS prior,
         least(greatest(v.view, -0.30), 0.30) AS ml,
         greatest(v.confidence, 0.05) AS c
  FROM v LEFT JOIN p USING (view_id)
)
SELECT view_id, ticker, prior, ml, least(greatest(c * ml + (1 - c) * prior, -0.35), 0.35) AS shrunk FROM s
