WITH per AS (
    SELECT country_id AS country, author_id, CAST(count(DISTINCT tweet_id) AS BIGINT) AS n_posts
    FROM tweets WHERE country_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n_posts DESC, author_id) AS INTEGER) AS rank FROM per
)
SELECT r.country, r.rank, r.author_id, r.n_posts, u.user_name
FROM ranked r LEFT JOIN (SELECT user_id, max(user_name) AS user_name FROM users GROUP BY ALL) u ON u.user_id = r.author_id
WHERE r.rank <= 10
