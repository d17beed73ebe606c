WITH feeds AS (
  SELECT 'valuations' AS feed, target_date, code FROM valuations
  UNION ALL SELECT 'fin_ratios', target_date, code FROM fin_ratios
  UNION ALL SELECT 'scorecards', target_date, code FROM scorecards
)
SELECT feed, target_date, code, CAST(count(*) AS BIGINT) AS rows
FROM feeds f
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.target_date = f.target_date AND l.code = f.code)
GROUP BY feed, target_date, code
