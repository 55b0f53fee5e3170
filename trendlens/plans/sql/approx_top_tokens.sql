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
t AS (SELECT country_id AS country, token, CAST(count(*) AS DOUBLE) AS est_total FROM words
      WHERE country_id IS NOT NULL GROUP BY ALL)
SELECT country, rank, token, est_total FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY est_total DESC, token) AS INTEGER) AS rank FROM t
) WHERE rank <= 10
