WITH g AS (
    SELECT tweet_id, author_id, tweet, tweet_date, country_id, CAST(count(*) AS BIGINT) AS n_rows
    FROM tweets GROUP BY ALL
),
rules AS (
    SELECT tweet_id, country_id, tweet_date, n_rows,
           unnest([CASE WHEN tweet_id IS NULL OR length(tweet_id) > 25 THEN 'tweet_id' END,
                   CASE WHEN author_id IS NULL OR length(author_id) > 50 THEN 'author_id' END,
                   CASE WHEN tweet IS NULL THEN 'tweet' END,
                   CASE WHEN length(country_id) > 25 THEN 'country_id' END,
                   CASE WHEN tweet_date IS NULL THEN 'tweet_date' END]) AS rule
    FROM g
)
SELECT tweet_id, country_id, tweet_date, rule, n_rows FROM rules WHERE rule IS NOT NULL
