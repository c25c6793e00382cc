-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
tagged AS (
    SELECT CASE
        WHEN n_fields < 102 THEN 'short_row'
        WHEN coalesce(trim(country, w) <> 'United States', true) THEN 'not_us'
        WHEN coalesce(NOT (trim(nkill, w) = '' OR regexp_full_match(trim(nkill, w), '[+-]?[0-9]+')), true)
          OR coalesce(NOT (trim(nwound, w) = '' OR regexp_full_match(trim(nwound, w), '[+-]?[0-9]+')), true)
          THEN 'bad_casualties'
        WHEN CASE WHEN regexp_full_match((trim(year, w) || '-' || CASE WHEN length(trim(month, w)) < 2 THEN lpad(trim(month, w), 2, '0') ELSE trim(month, w) END || '-' || CASE WHEN length(trim(day, w)) < 2 THEN lpad(trim(day, w), 2, '0') ELSE trim(day, w) END), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr((trim(year, w) || '-' || CASE WHEN length(trim(month, w)) < 2 THEN lpad(trim(month, w), 2, '0') ELSE trim(month, w) END || '-' || CASE WHEN length(trim(day, w)) < 2 THEN lpad(trim(day, w), 2, '0') ELSE trim(day, w) END), 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part((trim(year, w) || '-' || CASE WHEN length(trim(month, w)) < 2 THEN lpad(trim(month, w), 2, '0') ELSE trim(month, w) END || '-' || CASE WHEN length(trim(day, w)) < 2 THEN lpad(trim(day, w), 2, '0') ELSE trim(day, w) END), '-', 1) AS INT), CAST(split_part((trim(year, w) || '-' || CASE WHEN length(trim(month, w)) < 2 THEN lpad(trim(month, w), 2, '0') ELSE trim(month, w) END || '-' || CASE WHEN length(trim(day, w)) < 2 THEN lpad(trim(day, w), 2, '0') ELSE trim(day, w) END), '-', 2) AS INT), CAST(split_part((trim(year, w) || '-' || CASE WHEN length(trim(month, w)) < 2 THEN lpad(trim(month, w), 2, '0') ELSE trim(month, w) END || '-' || CASE WHEN length(trim(day, w)) < 2 THEN lpad(trim(day, w), 2, '0') ELSE trim(day, w) END), '-', 3) AS INT)) AS DATE) END IS NULL THEN 'invalid_date'
        ELSE 'accepted' END AS reason
    FROM incidents, ws)
SELECT reason, count(*) AS rows FROM tagged GROUP BY reason
