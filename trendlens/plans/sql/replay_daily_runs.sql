-- All runs at once: a post has its first run's text, and from each run that finds it, that run's date.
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
           post_date AS tweet_date, query_country AS country_id, CAST(fetched_at AS DATE) AS run_date
    FROM valid
),
batches AS (
    SELECT run_date, tweet_id, country_id, arg_max(tweet, (tweet_date, tweet, author_id)) AS tweet, max(tweet_date) AS tweet_date
    FROM rows_in GROUP BY ALL
),
versions AS (
    SELECT run_date, tweet_id, country_id, tweet_date, first_value(tweet) OVER w AS tweet, lead(run_date) OVER w AS next_run
    FROM batches WINDOW w AS (PARTITION BY tweet_id, country_id ORDER BY run_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
runs AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run FROM search_pages),
seen AS (
    SELECT r.run, v.country_id, v.tweet_date, v.tweet
    FROM versions v JOIN runs r ON r.run >= v.run_date AND (v.next_run IS NULL OR r.run < v.next_run)
                                   AND v.tweet_date IN (r.run, r.run - 1)
),
pieces AS (
    SELECT run, country_id, tweet_date, unnest(string_split(tweet, ' ')) AS piece
    FROM seen WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL
),
words AS (
    SELECT run, country_id AS country, tweet_date AS date,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+') AND piece <> country_id
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
totals AS (
    SELECT run, country, token, CAST(sum(n) AS BIGINT) AS total
    FROM (SELECT run, country, date, token, count(*) AS n FROM words GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL
)
SELECT run AS run_date, country, CAST(row_number() OVER w AS INTEGER) AS rank, token, total
FROM totals WINDOW w AS (PARTITION BY run, country ORDER BY total DESC, token) QUALIFY rank <= 10
