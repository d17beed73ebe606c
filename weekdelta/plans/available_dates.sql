SELECT DISTINCT target_date FROM listings
WHERE target_date BETWEEN '20251001' AND '20251231'
ORDER BY target_date
