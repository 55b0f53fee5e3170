WITH wp AS (
    SELECT country_id, tweet_date, unnest(regexp_split_to_array(tweet, '\s+')) AS piece
    FROM tweets WHERE country_id IS NOT NULL AND tweet_date BETWEEN (SELECT max(tweet_date) FROM tweets) - 7 AND (SELECT max(tweet_date) FROM tweets)
),
tags AS (SELECT country_id AS country, tweet_date, lower(substr(piece, 2)) AS hashtag
         FROM wp WHERE regexp_full_match(piece, '#[\p{L}\p{N}_]+')),
per AS (SELECT country, hashtag,
               CAST(count(*) FILTER (WHERE tweet_date = (SELECT max(tweet_date) FROM tweets)) AS BIGINT) AS today,
               count(*) FILTER (WHERE tweet_date < (SELECT max(tweet_date) FROM tweets)) / 7 AS baseline
        FROM tags GROUP BY ALL),
scored AS (SELECT *, (today + 1) / (baseline + 1) AS score FROM per WHERE today >= 3)
SELECT country, rank, hashtag, today, baseline, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY score DESC, hashtag) AS INTEGER) AS rank FROM scored
) WHERE rank <= 10
