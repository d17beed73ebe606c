SELECT code, url_val, url_quote, url_fin FROM (
  SELECT code, url_val, url_quote, url_fin,
         row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
                            url_val ASC NULLS LAST, url_quote ASC NULLS LAST,
                            url_fin ASC NULLS LAST) AS rn
  FROM listings WHERE target_date BETWEEN '20251001' AND '20251231')
WHERE rn = 1
