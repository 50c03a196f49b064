-- uses: daily_returns
WITH d AS (SELECT factor, upper(trim(long_ticker)) AS lt, upper(trim(short_ticker)) AS st FROM factor_defs),
nf AS (SELECT count(*) AS n FROM d),
cal AS (SELECT DISTINCT date FROM daily_returns),
v AS (
  SELECT c.date, d.factor,
         CASE WHEN d.st IS NULL THEN l.ret ELSE l.ret - s.ret END AS ret
  FROM cal c CROSS JOIN d
  LEFT JOIN daily_returns l ON l.ticker = d.lt AND l.date = c.date
  LEFT JOIN daily_returns s ON s.ticker = d.st AND s.date = c.date
)
SELECT date, factor, ret FROM v
WHERE date IN (SELECT date FROM v GROUP BY date HAVING count(ret) = (SELECT n FROM nf))
