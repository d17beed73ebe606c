WITH panel AS (
  SELECT l.target_date, l.code, l.name, v.sector
  FROM listings l
  LEFT JOIN valuations v ON v.target_date = l.target_date AND v.code = l.code
  LEFT JOIN fin_ratios f ON f.target_date = l.target_date AND f.code = l.code
  LEFT JOIN scorecards s ON s.target_date = l.target_date AND s.code = l.code
  WHERE l.target_date BETWEEN '20251001' AND '20251231'
), per_date AS (
  SELECT code, name, sector, target_date, count(*) AS n FROM panel GROUP BY ALL
), per_identity AS (
  SELECT code, name, sector, CAST(round(exp(sum(ln(n)))) AS BIGINT) AS combos FROM per_date GROUP BY ALL
), d AS (
  SELECT count(DISTINCT target_date) AS dates FROM listings
  WHERE target_date BETWEEN '20251001' AND '20251231'
)
SELECT CAST(coalesce((SELECT sum(combos) FROM per_identity), 0) AS BIGINT) AS report_rows,
       CAST(d.dates AS INTEGER) AS dates,
       CAST(54 * greatest(d.dates - 1, 0) AS INTEGER) AS rules
FROM d
