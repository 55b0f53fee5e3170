WITH wpieces AS (
    SELECT tweet_id, country_id, tweet_date, unnest(regexp_split_to_array(tweet, '\s+')) AS piece
    FROM tweets WHERE country_id IS NOT NULL
),
m AS (
    SELECT country_id AS country, lower(regexp_extract(piece, '^@([A-Za-z0-9_]+)[:,.!?]?$', 1)) AS handle
    FROM wpieces WHERE regexp_full_match(piece, '@[A-Za-z0-9_]+[:,.!?]?')
),
counts AS (SELECT country, handle, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, handle) AS INTEGER) AS rank FROM counts
),
u AS (SELECT lower(user_name) AS handle, min(user_id) AS user_id FROM users WHERE user_name IS NOT NULL GROUP BY ALL)
SELECT r.country, r.rank, r.handle, r.n, u.user_id
FROM ranked r LEFT JOIN u ON u.handle = r.handle WHERE r.rank <= 10
