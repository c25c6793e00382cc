-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
tagged AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE) END AS session FROM price_bars)
SELECT file_name, regexp_replace(file_name, '\.txt$', '') AS stock, count(*) AS lines, count(DISTINCT session) AS sessions,
       min(session) AS first_session, max(session) AS last_session, max(file_time) AS file_time
FROM tagged GROUP BY file_name
