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
), batch AS (
    SELECT tweet_id, country_id,
           arg_max(author_id, (tweet_date, tweet, author_id)) AS author_id,
           arg_max(tweet, (tweet_date, tweet, author_id)) AS tweet,
           max(tweet_date) AS tweet_date
    FROM rows_in GROUP BY tweet_id, country_id
),
as_of AS (SELECT max(post_date) AS d FROM valid),
merged AS (
    SELECT t.tweet_id, t.author_id, t.tweet,
           CASE WHEN b.tweet_id IS NOT NULL THEN b.tweet_date ELSE t.tweet_date END AS tweet_date,
           t.country_id
    FROM tweets t LEFT JOIN batch b ON b.tweet_id = t.tweet_id AND b.country_id = t.country_id
    UNION ALL
    SELECT b.tweet_id, b.author_id, b.tweet, b.tweet_date, b.country_id
    FROM batch b WHERE NOT EXISTS (SELECT 1 FROM tweets t WHERE t.tweet_id = b.tweet_id AND t.country_id = b.country_id)
),
pieces AS (
    SELECT t.tweet_id, t.author_id, t.country_id, t.tweet_date,
           unnest(string_split(t.tweet, ' ')) AS piece,
           unnest(range(len(string_split(t.tweet, ' ')))) AS pos
    FROM merged t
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
    SELECT country_id AS country, tweet_date AS date, token, count(*) AS n FROM words
    WHERE country_id IS NOT NULL AND tweet_date BETWEEN (SELECT d FROM as_of) - 1 AND (SELECT d FROM as_of)
    GROUP BY ALL HAVING count(*) >= 2
),
totals AS (SELECT country, token, sum(n) AS total FROM daily GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, token) AS rank FROM totals),
lists AS (SELECT country, '{' || string_agg(token, ', ' ORDER BY rank) || '}' AS tokens FROM ranked WHERE rank <= 10 GROUP BY country)
SELECT l.country AS Country, CAST(c.latitude AS DOUBLE) AS Latitude,
       CAST(c.longitude AS DOUBLE) AS Longitude, l.tokens AS Tokens
FROM lists l JOIN countries c ON c.country_name = l.country
