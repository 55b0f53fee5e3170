WITH RECURSIVE posts AS (
    SELECT country_name AS country, post_id, arg_min(author_id, delivery_id) AS author_id, arg_min(created_at, delivery_id) AS created_at,
           replace(replace(arg_min(text, delivery_id), '''', ''), '$', '') AS tweet
    FROM stream_posts WHERE country_name IS NOT NULL GROUP BY country_name, post_id
),
pieces AS (
    SELECT post_id, author_id, created_at, country, unnest(string_split(tweet, ' ')) AS piece FROM posts
),
words AS (
    SELECT post_id, author_id, created_at, country,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+') AND piece <> country
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
sets AS (
    SELECT country, post_id, author_id, created_at, list(DISTINCT token) AS words
    FROM words GROUP BY ALL HAVING count(DISTINCT token) >= 5
),
copies AS (
    SELECT a.country, a.post_id AS post_a, a.author_id AS a, b.author_id AS b
    FROM sets a JOIN sets b ON a.country = b.country AND a.author_id <> b.author_id
                               AND b.created_at BETWEEN a.created_at - INTERVAL 10 MINUTE AND a.created_at + INTERVAL 10 MINUTE
    WHERE 5 * len(list_intersect(a.words, b.words)) >= 4 * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))
),
one_way AS (SELECT country, a, b FROM copies GROUP BY country, a, b HAVING count(DISTINCT post_a) >= 3),
links AS (SELECT x.* FROM one_way x JOIN one_way y ON x.country = y.country AND x.a = y.b AND x.b = y.a),
reach AS (
    SELECT country, a, a AS b FROM links
    UNION
    SELECT r.country, r.a, l.b FROM reach r JOIN links l ON l.country = r.country AND l.a = r.b
),
accounts AS (SELECT country, a AS author_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY country, a),
daily AS (
    SELECT w.country, w.token, count(*) AS n_all, count(*) FILTER (a.author_id IS NULL) AS n_clean
    FROM words w LEFT JOIN accounts a ON a.country = w.country AND a.author_id = w.author_id
    WHERE CAST(w.created_at AS DATE) >= (SELECT max(CAST(created_at AS DATE)) FROM stream_posts) - 1
    GROUP BY w.country, w.token, CAST(w.created_at AS DATE)
),
totals AS (
    SELECT country, token, CAST(coalesce(sum(n_all) FILTER (n_all >= 2), 0) AS BIGINT) AS total_all,
           CAST(coalesce(sum(n_clean) FILTER (n_clean >= 2), 0) AS BIGINT) AS total_clean
    FROM daily GROUP BY country, token
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_all DESC, token) AS INTEGER) AS rank_all,
           CAST(row_number() OVER (PARTITION BY country ORDER BY total_clean DESC, token) AS INTEGER) AS rank_clean
    FROM totals
),
listed AS (
    SELECT country, token, CASE WHEN rank_all <= 10 AND total_all > 0 THEN rank_all END AS rank_all,
           CASE WHEN rank_clean <= 10 AND total_clean > 0 THEN rank_clean END AS rank_clean, total_all, total_clean
    FROM ranked
)
SELECT * FROM listed WHERE rank_all IS NOT NULL OR rank_clean IS NOT NULL
