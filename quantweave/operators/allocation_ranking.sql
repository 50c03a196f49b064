-- uses: holding_weights, security_master
WITH s AS (
  SELECT w.portfolio_id, w.ticker, coalesce(m.sector, 'Other') AS sector, w.weight
  FROM holding_weights w LEFT JOIN security_master m USING (ticker)
),
t AS (SELECT portfolio_id, sector, sum(weight) AS tot FROM s GROUP BY ALL),
r AS (SELECT portfolio_id, sector, row_number() OVER (PARTITION BY portfolio_id ORDER BY tot, sector) AS sector_rank FROM t)
SELECT s.portfolio_id, s.ticker, s.sector, s.weight,
       CAST(row_number() OVER (PARTITION BY s.portfolio_id ORDER BY s.weight DESC, s.ticker) AS INTEGER) AS ticker_rank,
       CAST(r.sector_rank AS INTEGER) AS sector_rank
FROM s JOIN r USING (portfolio_id, sector)
