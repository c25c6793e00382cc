-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
clean AS (
    SELECT incident_id, trim(state, w) AS state,
           trim(year, w) || '-'
             || CASE WHEN length(trim(month, w)) < 2 THEN lpad(trim(month, w), 2, '0') ELSE trim(month, w) END || '-'
             || CASE WHEN length(trim(day, w)) < 2 THEN lpad(trim(day, w), 2, '0') ELSE trim(day, w) END AS date,
           trim(country, w) AS country, trim(city, w) AS city, trim(latitude, w) AS latitude,
           trim(longitude, w) AS longitude, trim(success, w) AS success, trim(suicide, w) AS suicide,
           trim(attack_type, w) AS attack_type,
           CASE WHEN trim(nkill, w) = '' THEN 0 ELSE TRY_CAST(trim(nkill, w) AS BIGINT) END AS nkill,
           CASE WHEN trim(nwound, w) = '' THEN 0 ELSE TRY_CAST(trim(nwound, w) AS BIGINT) END AS nwound
    FROM incidents, ws
    WHERE n_fields >= 102 AND trim(country, w) = 'United States'
      AND (trim(nkill, w) = '' OR regexp_full_match(trim(nkill, w), '[+-]?[0-9]+'))
      AND (trim(nwound, w) = '' OR regexp_full_match(trim(nwound, w), '[+-]?[0-9]+'))
),
cleaned AS (
    SELECT incident_id, state, date, country, city, latitude, longitude, success, suicide, attack_type,
           nkill, nwound, CAST(nkill AS DOUBLE) + CAST(nwound AS DOUBLE) * 0.5 AS severity
    FROM clean
),
merged AS (
    SELECT file_name, line_no, date, regexp_replace(file_name, '\.txt$', '') AS stock,
           coalesce(CASE WHEN regexp_full_match(trim(open, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(open, w) AS DOUBLE)) THEN TRY_CAST(trim(open, w) AS DOUBLE) END, 0.0) AS o, coalesce(CASE WHEN regexp_full_match(trim(close, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close, w) AS DOUBLE)) THEN TRY_CAST(trim(close, w) AS DOUBLE) END, 0.0) AS c
    FROM price_bars, ws WHERE n_fields <> 1
),
bars AS (
    SELECT file_name, line_no, date, stock, CAST(printf('%.4f', o) AS DOUBLE) + 0.0 AS open, CAST(printf('%.4f', c) AS DOUBLE) + 0.0 AS close, CAST(printf('%.4f', c - o) AS DOUBLE) + 0.0 AS difference
    FROM merged
),
days AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE) END AS incident_day FROM cleaned WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE) END IS NOT NULL),
on_days AS (SELECT * FROM bars WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE) END IN (SELECT incident_day FROM days)),
pct AS (SELECT *, CAST(printf('%.4f', (difference / open) * 100) AS DOUBLE) + 0.0 AS pct_difference FROM on_days WHERE open <> 0),
lookup AS (SELECT trim(date, w) AS date, arg_max(pct_difference, (file_name, line_no)) AS pct_difference
           FROM pct, ws GROUP BY trim(date, w))
SELECT cleaned.date, country, city, latitude, longitude, success, suicide, attack_type, nkill, nwound, severity,
       lookup.pct_difference
FROM cleaned LEFT JOIN lookup ON cleaned.date = lookup.date
