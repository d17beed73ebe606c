SELECT target_date, code, name, url_val, url_quote, url_fin
FROM listings
WHERE target_date IN (SELECT DISTINCT target_date FROM listings ORDER BY target_date DESC LIMIT 2)
