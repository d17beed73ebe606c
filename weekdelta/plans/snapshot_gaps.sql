WITH d AS (SELECT DISTINCT target_date FROM listings WHERE target_date BETWEEN '20251001' AND '20251231'),
seen AS (SELECT DISTINCT code, target_date FROM listings WHERE target_date BETWEEN '20251001' AND '20251231'),
span AS (SELECT code, min(target_date) AS first_d, max(target_date) AS last_d FROM seen GROUP BY code)
SELECT s.code, d.target_date
FROM span s JOIN d ON d.target_date > s.first_d AND d.target_date < s.last_d
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.code = s.code AND x.target_date = d.target_date)
