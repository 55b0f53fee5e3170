SELECT tweet_id, country_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (tweet_id, author_id, tweet, tweet_date, country_id)) AS BIGINT) AS n_distinct,
       CAST(count(DISTINCT tweet_date) AS BIGINT) AS n_dates,
       CAST(count(DISTINCT tweet) AS BIGINT) AS n_texts
FROM tweets GROUP BY tweet_id, country_id HAVING count(*) > 1
