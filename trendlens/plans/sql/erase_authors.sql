WITH touched AS (
    SELECT DISTINCT country_id AS country, tweet_date AS date FROM tweets
    WHERE author_id = '1000' AND country_id IS NOT NULL AND tweet_date IS NOT NULL
),
posts_left AS (
    SELECT p.* FROM tweets p JOIN touched t ON t.country = p.country_id AND t.date = p.tweet_date
    WHERE p.author_id <> '1000'
),
pieces AS (
    SELECT country_id, tweet_date, unnest(string_split(tweet, ' ')) AS piece
    FROM posts_left WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL
),
words AS (
    SELECT country_id AS country, tweet_date AS date,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+') AND piece <> country_id
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
daily AS (
    SELECT country, date, token, count(*) AS n FROM words GROUP BY ALL HAVING count(*) >= 2
)
SELECT country, date, tokens FROM token_counts d
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.country = d.country AND strftime(t.date, '%Y-%m-%d') = d.date)
UNION ALL
SELECT country, strftime(date, '%Y-%m-%d') AS date,
       list(struct_pack(token := token, n := n) ORDER BY n DESC, token) AS tokens
FROM daily GROUP BY country, date
