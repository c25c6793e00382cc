-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
acc AS (
    SELECT trim(state, w) AS state, CASE WHEN regexp_full_match(trim(price, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, w) AS DOUBLE)) THEN TRY_CAST(trim(price, w) AS DOUBLE) END AS price, CASE WHEN regexp_full_match(trim(prev_sold_date, w), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(trim(prev_sold_date, w), 1, 4) <> '0000' THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(prev_sold_date, w), '-', 1) AS INT), CAST(split_part(trim(prev_sold_date, w), '-', 2) AS INT), CAST(split_part(trim(prev_sold_date, w), '-', 3) AS INT)) AS DATE) END AS sold
    FROM listings, ws
    WHERE n_fields >= 9 AND trim(state, w) <> '' AND CASE WHEN regexp_full_match(trim(price, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, w) AS DOUBLE)) THEN TRY_CAST(trim(price, w) AS DOUBLE) END IS NOT NULL
),
dated AS (SELECT * FROM acc WHERE sold IS NOT NULL),
us AS (
    SELECT trim(state, w) AS state, incidents.* EXCLUDE (state) FROM incidents, ws
    WHERE n_fields >= 12 AND trim(country, w) = 'United States' AND trim(state, w) <> ''
),
counts AS (
    SELECT state, CASE WHEN regexp_full_match(trim(year, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, w) AS BIGINT) END AS year, count(*) AS n
    FROM us, ws
    WHERE CASE WHEN regexp_full_match(trim(year, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, w) AS BIGINT) END IS NOT NULL
    GROUP BY 1, 2
),
prices AS (
    SELECT state, CAST(year(sold) AS BIGINT) AS year, count(*) AS listings,
           CAST(printf('%.2f', CASE WHEN count(*) FILTER (WHERE abs(price) >= 1e15) = 0 THEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / count(price) ELSE avg(price) END) AS DOUBLE) + 0.0 AS avg_price
    FROM dated GROUP BY 1, 2
)
SELECT prices.state, prices.year, listings, avg_price, coalesce(n, 0) AS incidents
FROM prices LEFT JOIN counts ON prices.state = counts.state AND prices.year = counts.year
