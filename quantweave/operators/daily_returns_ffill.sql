-- uses: daily_prices
WITH cal AS (SELECT date, row_number() OVER (ORDER BY date) AS di FROM (SELECT DISTINCT date FROM daily_prices)),
p AS (SELECT d.ticker, c.di, d.price FROM daily_prices d JOIN cal c USING (date)),
b AS (SELECT ticker, min(di) AS lo, max(di) AS hi FROM p GROUP BY ticker),
g AS (SELECT b.ticker, c.date, c.di, b.lo FROM b JOIN cal c ON c.di >= b.lo AND c.di <= b.hi),
f AS (
  SELECT g.ticker, g.date, g.di, g.lo,
         last_value(p.price IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.di
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM g LEFT JOIN p ON p.ticker = g.ticker AND p.di = g.di
)
SELECT ticker, date, ret FROM (
  SELECT ticker, date, di, lo, fp / lag(fp) OVER (PARTITION BY ticker ORDER BY di) - 1 AS ret FROM f
) WHERE di > lo
