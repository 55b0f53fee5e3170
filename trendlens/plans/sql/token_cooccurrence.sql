WITH pieces AS (
    SELECT t.rid, t.tweet_id, t.author_id, t.country_id, t.tweet_date,
           unnest(string_split(t.tweet, ' ')) AS piece,
           unnest(range(len(string_split(t.tweet, ' ')))) AS pos
    FROM (SELECT row_number() OVER () AS rid, * FROM tweets) t
),
words AS (
    SELECT rid, tweet_id, author_id, country_id, tweet_date, CAST(pos AS INTEGER) AS pos,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+')
      AND (country_id IS NULL OR piece <> country_id)
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
rw AS (SELECT DISTINCT rid, country_id, token FROM words
       WHERE country_id IS NOT NULL AND tweet_date BETWEEN (SELECT max(tweet_date) FROM tweets) - 1 AND (SELECT max(tweet_date) FROM tweets)),
pairs AS (SELECT a.country_id AS country, a.token AS token_a, b.token AS token_b, count(*) AS n
          FROM rw a JOIN rw b ON a.rid = b.rid AND a.token < b.token GROUP BY ALL HAVING count(*) >= 3)
SELECT country, rank, token_a, token_b, CAST(n AS BIGINT) AS n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, token_a, token_b) AS INTEGER) AS rank FROM pairs
) WHERE rank <= 20
