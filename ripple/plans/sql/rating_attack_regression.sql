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
attacks AS (SELECT parks.branch AS site, year, month, count(*) AS n
            FROM months, ws, parks WHERE year BETWEEN 2010 AND 2017 AND trim(months.country, w) = parks.country
            GROUP BY 1, 2, 3),
ratings AS (SELECT branch AS site, year, month, avg(rating) AS r FROM accepted
            WHERE branch IN (SELECT branch FROM parks) GROUP BY 1, 2, 3),
train AS (SELECT ratings.site, CAST(coalesce(n, 0) AS DOUBLE) AS x, r AS y
          FROM ratings LEFT JOIN attacks
            ON attacks.site = ratings.site AND attacks.year = ratings.year AND attacks.month = ratings.month),
fit AS (SELECT site, count(*) AS months, count(*) >= 2 AND min(x) <> max(x) AS ok,
               regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2 FROM train GROUP BY site)
SELECT site, months, CASE WHEN ok THEN a END AS intercept, CASE WHEN ok THEN b END AS slope,
       CASE WHEN ok THEN r2 END AS r2 FROM fit
