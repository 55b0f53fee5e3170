WITH pieces AS (
    SELECT t.tweet_id, t.tweet, t.country_id, t.tweet_date,
           unnest(string_split(t.tweet, ' ')) AS piece,
           unnest(range(len(string_split(t.tweet, ' ')))) AS pos
    FROM tweets t
),
words AS (
    SELECT tweet_id, tweet, country_id, tweet_date, CAST(pos AS INTEGER) AS pos,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+')
      AND (country_id IS NULL OR piece <> country_id)
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
daily AS (
    SELECT country_id AS country, tweet_date AS date, token, CAST(count(*) AS BIGINT) AS n
    FROM words
    WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT max(tweet_date) AS as_of FROM tweets),
totals AS (
    SELECT d.as_of, k.country, k.token, CAST(sum(k.n) AS BIGINT) AS total
    FROM days d JOIN daily k ON k.date IN (d.as_of, d.as_of - 1)
    WHERE k.n >= 2
    GROUP BY ALL
),
trending AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total DESC, token) AS INTEGER) AS token_rank FROM totals
),
uses AS (
    SELECT t.country, t.token_rank, t.token, w.tweet_id, w.tweet_date, w.tweet,
           row_number() OVER (PARTITION BY t.country, t.token, w.tweet_id ORDER BY w.tweet_date DESC, w.tweet DESC) AS copy
    FROM trending t JOIN words w ON w.country_id = t.country AND w.token = t.token AND w.tweet_date IN (t.as_of, t.as_of - 1)
    WHERE t.token_rank <= 10
)
SELECT country, token_rank, token, n_posts, post_rank, tweet_id, tweet_date, tweet FROM (
    SELECT *, count(*) OVER (PARTITION BY country, token) AS n_posts,
           CAST(row_number() OVER (PARTITION BY country, token ORDER BY tweet_date DESC, tweet_id DESC) AS INTEGER) AS post_rank
    FROM uses WHERE copy = 1
) WHERE post_rank <= 3
