WITH days AS (
    SELECT unnest(generate_series(min(tweet_date), max(tweet_date), INTERVAL 1 DAY))::DATE AS date
    FROM tweets WHERE tweet_date IS NOT NULL
),
grid AS (SELECT DISTINCT c.country_name AS country, d.date FROM countries c, days d),
counts AS (
    SELECT country_id AS country, tweet_date AS date, count(*) AS n_rows,
           count(DISTINCT tweet_id) AS n_posts, count(DISTINCT author_id) AS n_authors
    FROM tweets WHERE tweet_date IS NOT NULL GROUP BY ALL
)
SELECT g.country, g.date, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(n_posts, 0) AS BIGINT) AS n_posts, CAST(coalesce(n_authors, 0) AS BIGINT) AS n_authors
FROM grid g LEFT JOIN counts c ON c.country = g.country AND c.date = g.date
