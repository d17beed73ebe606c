WITH ids AS (
  SELECT DISTINCT l.code, l.name, v.sector
  FROM listings l
  LEFT JOIN valuations v ON v.target_date = l.target_date AND v.code = l.code
  LEFT JOIN fin_ratios f ON f.target_date = l.target_date AND f.code = l.code
  LEFT JOIN scorecards s ON s.target_date = l.target_date AND s.code = l.code
  WHERE l.target_date BETWEEN '20251001' AND '20251231'
)
SELECT code, CAST(count(*) AS INTEGER) AS identities,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
       list_sort(list_distinct(list(sector) FILTER (WHERE sector IS NOT NULL))) AS sectors
FROM ids GROUP BY code HAVING count(*) > 1
