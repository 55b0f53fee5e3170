SELECT author_id, CAST(count(DISTINCT country_id) AS BIGINT) AS n_countries,
       CAST(count(DISTINCT tweet_id) AS BIGINT) AS n_posts
FROM tweets WHERE country_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT country_id) >= 3
