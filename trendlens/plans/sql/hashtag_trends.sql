WITH wpieces AS (
    SELECT tweet_id, country_id, tweet_date, unnest(regexp_split_to_array(tweet, '\s+')) AS piece
    FROM tweets WHERE country_id IS NOT NULL
),
tags AS (
    SELECT country_id AS country, lower(substr(piece, 2)) AS hashtag
    FROM wpieces
    WHERE tweet_date BETWEEN (SELECT max(tweet_date) FROM tweets) - 1 AND (SELECT max(tweet_date) FROM tweets) AND regexp_full_match(piece, '#[\p{L}\p{N}_]+')
),
counts AS (SELECT country, hashtag, CAST(count(*) AS BIGINT) AS n FROM tags GROUP BY ALL)
SELECT country, rank, hashtag, n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM counts
) WHERE rank <= 10
