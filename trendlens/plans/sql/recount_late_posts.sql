WITH ok AS (
    SELECT page_id, query_country, fetched_at,
           json_transform(body, '{"data":[{"id":"VARCHAR","author_id":"VARCHAR","created_at":"VARCHAR","lang":"VARCHAR","text":"VARCHAR","referenced_tweets":[{"type":"VARCHAR"}]}]}') AS j
    FROM search_pages WHERE json_valid(body)
),
posts AS (
    SELECT page_id, query_country, fetched_at,
           CAST(unnest(range(len(j.data))) AS INTEGER) AS pos,
           unnest(j.data) AS p
    FROM ok WHERE j.data IS NOT NULL
),
flat AS (
    SELECT page_id, pos, query_country, fetched_at, p.id AS id, p.author_id AS author_id,
           p.text AS text, p.created_at AS created_at, p.lang AS lang,
           coalesce(list_bool_or(list_transform(p.referenced_tweets, lambda r: r.type = 'retweeted')), false) AS is_retweet,
           CASE WHEN regexp_full_match(split_part(p.created_at, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(split_part(p.created_at, 'T', 1), '%Y-%m-%d')::DATE END AS post_date
    FROM posts
),
valid AS (
    SELECT * FROM flat
    WHERE id IS NOT NULL AND author_id IS NOT NULL AND text IS NOT NULL AND post_date IS NOT NULL
),
rows_in AS (
    SELECT id AS tweet_id, author_id, replace(replace(text, '''', ''), '$', '') AS tweet,
           post_date AS tweet_date, query_country AS country_id
    FROM valid
),
batch AS (
    SELECT tweet_id, country_id,
           arg_max(author_id, (tweet_date, tweet, author_id)) AS author_id,
           arg_max(tweet, (tweet_date, tweet, author_id)) AS tweet,
           max(tweet_date) AS tweet_date
    FROM rows_in GROUP BY tweet_id, country_id
),
merged AS (
    SELECT t.tweet_id, t.author_id, t.tweet,
           CASE WHEN b.tweet_id IS NOT NULL THEN b.tweet_date ELSE t.tweet_date END AS tweet_date,
           t.country_id
    FROM tweets t LEFT JOIN batch b ON b.tweet_id = t.tweet_id AND b.country_id = t.country_id
    UNION ALL
    SELECT b.tweet_id, b.author_id, b.tweet, b.tweet_date, b.country_id
    FROM batch b WHERE NOT EXISTS (SELECT 1 FROM tweets t WHERE t.tweet_id = b.tweet_id AND t.country_id = b.country_id)
),
changes AS (
    SELECT b.country_id, b.tweet_date AS new_date, t.tweet_date AS old_date
    FROM batch b LEFT JOIN tweets t ON t.tweet_id = b.tweet_id AND t.country_id = b.country_id
    WHERE t.tweet_id IS NULL OR t.tweet_date IS DISTINCT FROM b.tweet_date
),
touched AS (
    SELECT country_id AS country, new_date AS date FROM changes WHERE new_date IS NOT NULL
    UNION SELECT country_id, old_date FROM changes WHERE old_date IS NOT NULL
),
posts_left AS (SELECT m.* FROM merged m JOIN touched t ON t.country = m.country_id AND t.date = m.tweet_date),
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
