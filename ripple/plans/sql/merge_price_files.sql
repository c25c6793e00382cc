-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
merged AS (
    SELECT file_name, line_no, date, regexp_replace(file_name, '\.txt$', '') AS stock,
           coalesce(CASE WHEN regexp_full_match(trim(open, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(open, w) AS DOUBLE)) THEN TRY_CAST(trim(open, w) AS DOUBLE) END, 0.0) AS o, coalesce(CASE WHEN regexp_full_match(trim(close, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close, w) AS DOUBLE)) THEN TRY_CAST(trim(close, w) AS DOUBLE) END, 0.0) AS c
    FROM price_bars, ws WHERE n_fields <> 1
),
bars AS (
    SELECT file_name, line_no, date, stock, CAST(printf('%.4f', o) AS DOUBLE) + 0.0 AS open, CAST(printf('%.4f', c) AS DOUBLE) + 0.0 AS close, CAST(printf('%.4f', c - o) AS DOUBLE) + 0.0 AS difference
    FROM merged
)
SELECT date, stock, open, close, difference FROM bars
