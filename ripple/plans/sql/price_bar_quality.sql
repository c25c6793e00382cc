-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
tagged AS (SELECT *, CASE WHEN regexp_full_match(trim(open, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(open, w) AS DOUBLE)) THEN TRY_CAST(trim(open, w) AS DOUBLE) END AS o, CASE WHEN regexp_full_match(trim(close, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close, w) AS DOUBLE)) THEN TRY_CAST(trim(close, w) AS DOUBLE) END AS c FROM price_bars, ws)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE n_fields = 1) AS blank_lines,
       count(*) FILTER (WHERE n_fields > 1 AND n_fields < 5) AS short_lines,
       count(*) FILTER (WHERE n_fields >= 5 AND CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE) END IS NULL) AS bad_dates,
       count(*) FILTER (WHERE n_fields >= 5 AND (o IS NULL OR c IS NULL)) AS bad_prices,
       count(*) FILTER (WHERE o IS NOT NULL AND CAST(printf('%.4f', o) AS DOUBLE) + 0.0 = 0) AS zero_opens,
       count(*) - count(DISTINCT CASE WHEN n_fields > 1 THEN (date, open, high, low, close, volume) END) AS repeated_lines
FROM tagged GROUP BY file_name
