WITH per AS (
  SELECT 'listings' AS table_name, target_date, code, count(*) AS rows FROM listings GROUP BY ALL
  UNION ALL SELECT 'valuations', target_date, code, count(*) FROM valuations GROUP BY ALL
  UNION ALL SELECT 'fin_ratios', target_date, code, count(*) FROM fin_ratios GROUP BY ALL
  UNION ALL SELECT 'scorecards', target_date, code, count(*) FROM scorecards GROUP BY ALL
),
dist AS (
  SELECT 'listings' AS table_name, target_date, code, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM listings) GROUP BY ALL
  UNION ALL SELECT 'valuations', target_date, code, count(*) FROM (SELECT DISTINCT * FROM valuations) GROUP BY ALL
  UNION ALL SELECT 'fin_ratios', target_date, code, count(*) FROM (SELECT DISTINCT * FROM fin_ratios) GROUP BY ALL
  UNION ALL SELECT 'scorecards', target_date, code, count(*) FROM (SELECT DISTINCT * FROM scorecards) GROUP BY ALL
)
SELECT p.table_name, p.target_date, p.code, CAST(p.rows AS BIGINT) AS rows,
       CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM per p JOIN dist d USING (table_name, target_date, code)
WHERE p.rows > 1
