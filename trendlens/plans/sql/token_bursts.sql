WITH pieces AS (
    SELECT t.tweet_id, t.author_id, t.country_id, t.tweet_date,
           unnest(string_split(t.tweet, ' ')) AS piece,
           unnest(range(len(string_split(t.tweet, ' ')))) AS pos
    FROM tweets t
),
words AS (
    SELECT tweet_id, author_id, country_id, tweet_date, CAST(pos AS INTEGER) AS pos,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+')
      AND (country_id IS NULL OR piece <> country_id)
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
daily AS (
    SELECT country_id AS country, tweet_date AS date, token, CAST(count(*) AS BIGINT) AS n
    FROM words
    WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL
    GROUP BY ALL
),
per AS (
    SELECT country, token,
           CAST(sum(CASE WHEN date = (SELECT max(tweet_date) FROM tweets) THEN n ELSE 0 END) AS BIGINT) AS today,
           CAST(sum(CASE WHEN date BETWEEN (SELECT max(tweet_date) FROM tweets) - 7 AND (SELECT max(tweet_date) FROM tweets) - 1 THEN n ELSE 0 END) AS DOUBLE) / 7 AS baseline
    FROM daily GROUP BY ALL
),
scored AS (SELECT *, (today + 1) / (baseline + 1) AS score FROM per WHERE today >= 5)
SELECT country, rank, token, today, baseline, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY score DESC, token) AS INTEGER) AS rank FROM scored
) WHERE rank <= 10
