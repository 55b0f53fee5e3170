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
), firsts AS (
    SELECT tweet_id, author_id, tweet, tweet_date, country_id FROM (
        SELECT id AS tweet_id, author_id, replace(replace(text, '''', ''), '$', '') AS tweet,
               post_date AS tweet_date, query_country AS country_id,
               row_number() OVER (PARTITION BY id, query_country ORDER BY fetched_at, page_id, pos) AS r
        FROM valid
    ) WHERE r = 1
),
tweets AS (SELECT * FROM firsts),
pieces AS (
    SELECT t.tweet_id, t.author_id, t.country_id, t.tweet_date,
           unnest(string_split(t.tweet, ' ')) AS piece,
           unnest(range(len(string_split(t.tweet, ' ')))) AS pos
    FROM tweets t
),
words AS (
    SELECT tweet_id, author_id, country_id, tweet_date, CAST(pos AS INTEGER) AS pos,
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
    FROM words WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL GROUP BY ALL
)
SELECT country, date, token, n FROM daily
