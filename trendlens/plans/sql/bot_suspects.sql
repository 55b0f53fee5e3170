WITH daily AS (
    SELECT author_id, tweet_date, count(DISTINCT tweet_id) AS daily
    FROM tweets WHERE tweet_date IS NOT NULL GROUP BY ALL
),
peak AS (
    SELECT author_id, max(daily) AS max_daily, arg_min(tweet_date, (-daily, tweet_date)) AS peak_date
    FROM daily GROUP BY ALL
),
totals AS (
    SELECT author_id, count(DISTINCT tweet_id) AS n_posts, count(DISTINCT tweet) AS n_texts
    FROM tweets GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY max_daily DESC, n_posts DESC, p.author_id) AS INTEGER) AS rank,
       p.author_id, CAST(max_daily AS BIGINT) AS max_daily, peak_date,
       CAST(n_posts AS BIGINT) AS n_posts, CAST(n_texts AS BIGINT) AS n_texts
FROM peak p JOIN totals t ON t.author_id = p.author_id
ORDER BY rank LIMIT 20
