WITH wpieces AS (
    SELECT tweet_id, country_id, tweet_date, unnest(regexp_split_to_array(tweet, '\s+')) AS piece
    FROM tweets WHERE country_id IS NOT NULL
),
links AS (
    SELECT country_id AS country, tweet_id,
           lower(regexp_extract(piece, '^(?i:https?)://([^/?#]*)', 1)) AS host
    FROM wpieces WHERE regexp_matches(piece, '^(?i:https?)://')
)
SELECT country, host, CAST(count(*) AS BIGINT) AS n_links, CAST(count(DISTINCT tweet_id) AS BIGINT) AS n_posts
FROM links WHERE host <> '' GROUP BY ALL
