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
train AS (SELECT * FROM tweets WHERE country_id IS NOT NULL),
tp AS (SELECT country_id, unnest(string_split(tweet, ' ')) AS piece FROM train),
tw AS (
    SELECT country_id, CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token FROM tp
    WHERE regexp_full_match(piece, '\p{L}+') AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
counts AS (SELECT token, country_id AS cls, count(*) AS cnt FROM tw GROUP BY ALL),
vocab AS (SELECT count(DISTINCT token) AS v FROM tw),
tot AS (SELECT country_id AS cls, count(*) AS tot FROM tw GROUP BY ALL),
docs AS (SELECT country_id AS cls, count(*) AS docs FROM train GROUP BY ALL),
classes AS (
    SELECT d.cls, ln(d.docs) - ln((SELECT count(*) FROM train)) AS lp,
           ln(coalesce(t.tot, 0) + (SELECT v FROM vocab)) AS ld
    FROM docs d LEFT JOIN tot t USING (cls)
),
test AS (SELECT page_id, pos, rows_text FROM (SELECT page_id, pos, replace(replace(text, '''', ''), '$', '') AS rows_text FROM valid)),
qp AS (SELECT page_id, pos, unnest(string_split(rows_text, ' ')) AS piece FROM test),
qt AS (
    SELECT page_id, pos, CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token FROM qp
    WHERE regexp_full_match(piece, '\p{L}+') AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
seen AS (SELECT * FROM qt WHERE token IN (SELECT token FROM counts)),
nseen AS (SELECT page_id, pos, count(*) AS n FROM seen GROUP BY ALL),
sparse AS (SELECT page_id, pos, cls, sum(ln(cnt + 1)) AS s FROM seen JOIN counts USING (token) GROUP BY ALL),
scores AS (
    SELECT p.page_id, p.pos, c.cls, c.lp - coalesce(n.n, 0) * c.ld + coalesce(s.s, 0) AS score
    FROM test p CROSS JOIN classes c
    LEFT JOIN nseen n ON n.page_id = p.page_id AND n.pos = p.pos
    LEFT JOIN sparse s ON s.page_id = p.page_id AND s.pos = p.pos AND s.cls = c.cls
)
SELECT page_id, pos, cls AS predicted, score AS log_score FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id, pos ORDER BY score DESC, cls) AS r FROM scores
) WHERE r = 1
