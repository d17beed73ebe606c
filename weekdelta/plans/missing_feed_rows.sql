WITH keys AS (SELECT DISTINCT target_date, code FROM listings
              WHERE target_date BETWEEN '20251001' AND '20251231')
SELECT k.target_date, k.code, 'valuations' AS feed FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM valuations f WHERE f.target_date = k.target_date AND f.code = k.code)
UNION ALL
SELECT k.target_date, k.code, 'fin_ratios' FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM fin_ratios f WHERE f.target_date = k.target_date AND f.code = k.code)
UNION ALL
SELECT k.target_date, k.code, 'scorecards' FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM scorecards f WHERE f.target_date = k.target_date AND f.code = k.code)
