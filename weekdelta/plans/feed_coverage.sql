WITH listed AS (SELECT DISTINCT target_date, code FROM listings),
feeds AS (
  SELECT DISTINCT 'valuations' AS feed, target_date, code FROM valuations
  UNION ALL SELECT DISTINCT 'fin_ratios', target_date, code FROM fin_ratios
  UNION ALL SELECT DISTINCT 'scorecards', target_date, code FROM scorecards
),
names AS (SELECT unnest(['valuations', 'fin_ratios', 'scorecards']) AS feed)
SELECT l.target_date, n.feed, CAST(count(*) AS BIGINT) AS listed,
       CAST(count(f.code) AS BIGINT) AS covered,
       CAST(count(f.code) AS DOUBLE) / count(*) AS coverage
FROM listed l CROSS JOIN names n
LEFT JOIN feeds f ON f.feed = n.feed AND f.target_date = l.target_date AND f.code = l.code
GROUP BY l.target_date, n.feed
