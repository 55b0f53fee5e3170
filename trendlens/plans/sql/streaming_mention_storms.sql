WITH posts AS (
    SELECT post_id, arg_min(author_id, delivery_id) AS author_id, arg_min(created_at, delivery_id) AS created_at,
           arg_min(text, delivery_id) AS text
    FROM stream_posts GROUP BY post_id
),
pieces AS (SELECT post_id, author_id, created_at, unnest(regexp_split_to_array(text, '[\s\x0B\x{0085}\p{Z}]+')) AS piece FROM posts),
handles AS (SELECT lower(user_name) AS handle, min(user_id) AS user_id FROM users WHERE user_name IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
named AS (
    SELECT DISTINCT h.user_id, p.created_at AS posted_at, p.author_id, p.post_id
    FROM pieces p JOIN handles h ON h.handle = lower(regexp_extract(p.piece, '^@([A-Za-z0-9_]+)[:,.!?]?$', 1))
    WHERE regexp_full_match(p.piece, '@[A-Za-z0-9_]+[:,.!?]?') AND h.user_id <> p.author_id
),
marked AS (
    SELECT *, coalesce(posted_at > lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at) + INTERVAL 10 MINUTE, true) AS opens FROM named
),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY posted_at) AS run FROM marked)
SELECT user_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS n_posts, count(DISTINCT author_id) AS n_accounts
FROM runs GROUP BY user_id, run HAVING count(DISTINCT author_id) >= 5
