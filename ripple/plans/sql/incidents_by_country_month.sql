-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
months AS (
    SELECT CASE WHEN regexp_full_match(trim(year, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, w) AS BIGINT) END AS year, CASE WHEN regexp_full_match(trim(month, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, w) AS BIGINT) END AS month, incidents.*
    FROM incidents, ws
    WHERE n_fields >= 102 AND CASE WHEN regexp_full_match(trim(year, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, w) AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(month, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, w) AS BIGINT) END IS NOT NULL
)
SELECT trim(country, w) AS country, year, month, count(*) AS incidents FROM months, ws GROUP BY 1, 2, 3
