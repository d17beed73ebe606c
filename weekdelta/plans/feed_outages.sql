WITH dates AS (SELECT DISTINCT target_date FROM listings),
names AS (SELECT unnest(['valuations', 'fin_ratios', 'scorecards']) AS feed),
present AS (
  SELECT DISTINCT 'valuations' AS feed, target_date FROM valuations
  UNION ALL SELECT DISTINCT 'fin_ratios', target_date FROM fin_ratios
  UNION ALL SELECT DISTINCT 'scorecards', target_date FROM scorecards
)
SELECT d.target_date, n.feed FROM dates d CROSS JOIN names n
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.feed = n.feed AND p.target_date = d.target_date)
