-- w: the white space that stripping removes (what Python's str.strip() removes).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
counted AS (SELECT trim(branch, w) AS branch, CASE WHEN regexp_full_match(trim(rating, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(rating, w) AS BIGINT) END AS rating FROM reviews, ws
            WHERE n_fields >= 6 AND CASE WHEN regexp_full_match(trim(rating, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(rating, w) AS BIGINT) END IS NOT NULL),
per AS (SELECT branch, rating, count(*) AS reviews FROM counted GROUP BY branch, rating)
SELECT branch, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY branch) AS share FROM per
