WITH ids AS (
  SELECT DISTINCT l.code, l.name, v.sector
  FROM listings l LEFT JOIN valuations v ON v.target_date = l.target_date AND v.code = l.code
  WHERE l.target_date BETWEEN '20251001' AND '20251231'
), links AS (
  SELECT code, url_val, url_quote, url_fin FROM (
    SELECT code, url_val, url_quote, url_fin,
           row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
                              url_val ASC NULLS LAST, url_quote ASC NULLS LAST,
                              url_fin ASC NULLS LAST) AS rn
    FROM listings WHERE target_date BETWEEN '20251001' AND '20251231')
  WHERE rn = 1
)
SELECT ids.code, ids.name, ids.sector, links.url_val, links.url_quote, links.url_fin
FROM ids LEFT JOIN links ON links.code = ids.code
