-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
acc AS (
    SELECT trim(state, w) AS state, trim(status, w) AS status, CASE WHEN regexp_full_match(trim(price, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, w) AS DOUBLE)) THEN TRY_CAST(trim(price, w) AS DOUBLE) END AS price
    FROM listings, ws
    WHERE n_fields >= 9 AND trim(state, w) <> '' AND CASE WHEN regexp_full_match(trim(price, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, w) AS DOUBLE)) THEN TRY_CAST(trim(price, w) AS DOUBLE) END IS NOT NULL
),
by_status AS (SELECT state, status, count(*) AS listings, CASE WHEN count(*) FILTER (WHERE abs(price) >= 1e15) = 0 THEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / count(price) ELSE avg(price) END AS avg_price FROM acc GROUP BY state, status)
SELECT state, status, listings, avg_price, listings / sum(listings) OVER (PARTITION BY state) AS share
FROM by_status
