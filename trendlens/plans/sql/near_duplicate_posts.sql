WITH latest AS (
    SELECT country_id, tweet_id, max(tweet) AS tweet FROM tweets WHERE country_id IS NOT NULL GROUP BY ALL
),
pieces AS (
    SELECT t.tweet_id, t.author_id, t.country_id, t.tweet_date,
           unnest(string_split(t.tweet, ' ')) AS piece,
           unnest(range(len(string_split(t.tweet, ' ')))) AS pos
    FROM (SELECT tweet_id, NULL AS author_id, country_id, NULL::DATE AS tweet_date, tweet FROM latest) t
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
sets AS (SELECT country_id, tweet_id, list_sort(list(DISTINCT token)) AS toks FROM words GROUP BY ALL HAVING count(DISTINCT token) >= 5),
pairs AS (
    SELECT a.country_id AS country, a.tweet_id AS tweet_id_a, b.tweet_id AS tweet_id_b,
           len(list_intersect(a.toks, b.toks)) / len(list_distinct(list_concat(a.toks, b.toks))) AS jaccard
    FROM sets a JOIN sets b ON a.country_id = b.country_id AND a.tweet_id < b.tweet_id
)
SELECT country, tweet_id_a, tweet_id_b, jaccard FROM pairs WHERE jaccard >= 0.8
