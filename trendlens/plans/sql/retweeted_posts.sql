WITH ok AS (
    SELECT page_id, query_country, fetched_at,
           json_transform(body, '{"data":[{"id":"VARCHAR","author_id":"VARCHAR","created_at":"VARCHAR","lang":"VARCHAR","text":"VARCHAR","referenced_tweets":[{"type":"VARCHAR","id":"VARCHAR"}]}]}') AS j
    FROM search_pages WHERE json_valid(body)
),
posts AS (
    SELECT page_id, query_country, fetched_at,
           CAST(unnest(range(len(j.data))) AS INTEGER) AS pos,
           unnest(j.data) AS p
    FROM ok WHERE j.data IS NOT NULL
),
valid AS (
    SELECT p, query_country FROM posts
    WHERE p.id IS NOT NULL AND p.author_id IS NOT NULL AND p.text IS NOT NULL
      AND regexp_full_match(split_part(p.created_at, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(split_part(p.created_at, 'T', 1), '%Y-%m-%d') IS NOT NULL
),
refs AS (SELECT p.id AS id, p.author_id AS account, query_country, unnest(p.referenced_tweets) AS r FROM valid),
stored AS (SELECT tweet_id, min(author_id) AS author_id FROM tweets GROUP BY tweet_id)
SELECT r.id AS tweet_id, count(DISTINCT refs.id) AS n_retweets, count(DISTINCT account) AS n_accounts,
       count(DISTINCT query_country) AS n_countries, any_value(stored.author_id) AS author_id
FROM refs LEFT JOIN stored ON stored.tweet_id = r.id
WHERE r.type = 'retweeted' AND r.id IS NOT NULL
GROUP BY r.id
