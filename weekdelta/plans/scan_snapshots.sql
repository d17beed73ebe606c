SELECT 'listings' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (target_date, code)) AS BIGINT) AS keys,
       CAST(count(DISTINCT target_date) AS BIGINT) AS dates FROM listings
UNION ALL
SELECT 'valuations', count(*), count(DISTINCT (target_date, code)), count(DISTINCT target_date) FROM valuations
UNION ALL
SELECT 'fin_ratios', count(*), count(DISTINCT (target_date, code)), count(DISTINCT target_date) FROM fin_ratios
UNION ALL
SELECT 'scorecards', count(*), count(DISTINCT (target_date, code)), count(DISTINCT target_date) FROM scorecards
