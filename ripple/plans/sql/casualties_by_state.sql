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
)
SELECT state, count(*) AS incidents, sum(nkill) AS killed, sum(nwound) AS wounded, sum(severity) AS total_severity
FROM cleaned WHERE state <> '' GROUP BY state
