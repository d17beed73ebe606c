WITH listed AS (SELECT DISTINCT code FROM listings),
feeds AS (
  SELECT 'valuations' AS feed, code, count(*) AS rows FROM valuations GROUP BY code
  UNION ALL SELECT 'fin_ratios', code, count(*) FROM fin_ratios GROUP BY code
  UNION ALL SELECT 'scorecards', code, count(*) FROM scorecards GROUP BY code
)
SELECT f.feed, f.code, l.code AS listed_code, CAST(f.rows AS BIGINT) AS rows
FROM feeds f JOIN listed l
  ON upper(regexp_replace(f.code, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(l.code, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM listed x WHERE x.code = f.code)
