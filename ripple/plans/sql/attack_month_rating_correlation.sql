-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
months AS (
    SELECT CASE WHEN regexp_full_match(trim(year, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, w) AS BIGINT) END AS year, CASE WHEN regexp_full_match(trim(month, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, w) AS BIGINT) END AS month, incidents.*
    FROM incidents, ws
    WHERE n_fields >= 102 AND CASE WHEN regexp_full_match(trim(year, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, w) AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(month, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, w) AS BIGINT) END IS NOT NULL
),
revs AS (
    SELECT CASE WHEN regexp_full_match(trim(split_part(trim(year_month, w), '-', 1), w), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(trim(year_month, w), '-', 1), w) AS BIGINT) END AS year,
           CASE WHEN regexp_full_match(trim(split_part(trim(year_month, w), '-', 2), w), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(trim(year_month, w), '-', 2), w) AS BIGINT) END AS month,
           CASE WHEN regexp_full_match(trim(rating, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(rating, w) AS BIGINT) END AS rating, trim(branch, w) AS branch, n_fields
    FROM reviews, ws
),
accepted AS (
    SELECT * FROM revs WHERE n_fields >= 6 AND year IS NOT NULL AND month IS NOT NULL AND rating IS NOT NULL
      AND year BETWEEN 2010 AND 2017
),
counts AS (SELECT year, month, count(*) AS n FROM months WHERE year BETWEEN 2010 AND 2017 GROUP BY year, month),
ratings AS (SELECT year, month, avg(rating) AS r FROM accepted GROUP BY year, month),
report AS (SELECT coalesce(n, 0) AS x, coalesce(r, 0.0) AS y
           FROM counts FULL JOIN ratings ON counts.year = ratings.year AND counts.month = ratings.month)
SELECT count(*) AS months, CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y) THEN corr(x, y) END AS correlation
FROM report
