SELECT target_date, code, name, url_val, url_quote, url_fin
FROM listings WHERE target_date BETWEEN '20251001' AND '20251231'
