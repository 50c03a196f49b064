WITH s AS (
  SELECT *, upper(trim(ticker)) AS t FROM securities
  QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)) ORDER BY updated_at DESC, security_id DESC) = 1
),
n AS (
  SELECT *, list_aggregate(list_transform(string_split(lower(trim(sector)), ' '),
             lambda x: upper(x[1:1]) || x[2:]), 'string_agg', ' ') AS sec
  FROM s
)
SELECT t AS ticker, security_id, name,
       CASE WHEN sector IS NULL OR trim(sector) = '' THEN 'Other' ELSE sec END AS sector,
       exchange,
       coalesce(market_cap, coalesce(shares_outstanding, 1e9) * coalesce(current_price, market_price, 100.0)) AS market_cap_resolved,
       delisted_on IS NULL AS listed
FROM n
