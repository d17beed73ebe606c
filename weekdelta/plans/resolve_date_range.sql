SELECT '20251001' AS start_date, '20251231' AS end_date,
       CAST(count(DISTINCT target_date) AS BIGINT) AS dates_held
FROM listings WHERE target_date BETWEEN '20251001' AND '20251231'
