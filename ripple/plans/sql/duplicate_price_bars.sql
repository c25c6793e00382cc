SELECT regexp_replace(file_name, '\.txt$', '') AS stock, date, count(*) AS lines,
       count(DISTINCT (open, high, low, close, volume)) AS variants
FROM price_bars WHERE n_fields > 1 GROUP BY 1, 2 HAVING count(*) >= 2
