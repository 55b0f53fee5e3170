WITH r AS (SELECT country_id AS country, length(tweet) AS len FROM tweets WHERE country_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY len) AS rn, count(*) OVER (PARTITION BY country) AS tot FROM r)
SELECT country, CAST(count(*) AS BIGINT) AS n, CAST(min(len) AS INTEGER) AS min_len, CAST(max(len) AS INTEGER) AS max_len,
       avg(len)::DOUBLE AS avg_len, CAST(min(CASE WHEN rn * 2 >= tot THEN len END) AS INTEGER) AS median_len
FROM ranked GROUP BY country
