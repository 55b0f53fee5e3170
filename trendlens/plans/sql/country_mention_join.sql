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
w AS (SELECT DISTINCT page_id, pos, id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')) AS word FROM valid)
SELECT w.page_id, w.pos, w.id, c.country_name
FROM w JOIN countries c ON lower(c.country_name) = w.word WHERE w.word <> ''
