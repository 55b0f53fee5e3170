SELECT author_id, CAST(count(*) AS BIGINT) AS n_rows
FROM tweets t WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.author_id)
GROUP BY ALL
