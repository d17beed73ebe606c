WITH v AS (SELECT DISTINCT code, target_date, sector FROM valuations),
d AS (SELECT code, target_date,
             lag(target_date) OVER (PARTITION BY code ORDER BY target_date) AS prev_date
      FROM (SELECT DISTINCT code, target_date FROM valuations))
SELECT DISTINCT d.code, d.prev_date, d.target_date, o.sector AS old_sector, n.sector AS new_sector
FROM d JOIN v n ON n.code = d.code AND n.target_date = d.target_date
       JOIN v o ON o.code = d.code AND o.target_date = d.prev_date
WHERE o.sector IS DISTINCT FROM n.sector
