WITH ok AS (
    SELECT page_id, fetched_at,
           json_transform(body, '{"includes":{"users":[{"id":"VARCHAR","username":"VARCHAR"}]}}') AS j
    FROM search_pages WHERE json_valid(body)
),
seen AS (
    SELECT u.id AS user_id, arg_max(u.username, (fetched_at, page_id)) AS user_name
    FROM (SELECT page_id, fetched_at, unnest(j.includes.users) AS u FROM ok WHERE j.includes.users IS NOT NULL)
    WHERE u.id IS NOT NULL GROUP BY ALL
)
SELECT user_id, user_name FROM seen
UNION ALL
SELECT user_id, user_name FROM users WHERE user_id NOT IN (SELECT user_id FROM seen)
