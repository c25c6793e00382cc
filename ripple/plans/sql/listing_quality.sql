-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
tagged AS (
    SELECT CASE
        WHEN n_fields < 9 THEN 'short_row'
        WHEN coalesce(trim(state, w) = '', true) THEN 'blank_state'
        WHEN CASE WHEN regexp_full_match(trim(price, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, w) AS DOUBLE)) THEN TRY_CAST(trim(price, w) AS DOUBLE) END IS NULL THEN 'bad_price'
        ELSE 'accepted' END AS reason
    FROM listings, ws)
SELECT reason, count(*) AS rows FROM tagged GROUP BY reason
