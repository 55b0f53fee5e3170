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
days AS (SELECT DISTINCT tweet_date AS as_of FROM tweets WHERE tweet_date IS NOT NULL),
totals AS (
    SELECT d.as_of, k.country, k.token, CAST(sum(k.n) AS BIGINT) AS total
    FROM days d JOIN daily k ON k.date IN (d.as_of, d.as_of - 1)
    WHERE k.n >= 2
    GROUP BY ALL
),
rolling AS (
    SELECT as_of, country, rank, token, total FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY as_of, country ORDER BY total DESC, token) AS INTEGER) AS rank
        FROM totals
    ) WHERE rank <= 10
),
marked AS (
    SELECT *, lag(as_of) OVER w IS DISTINCT FROM as_of - 1 AS opens
    FROM rolling WINDOW w AS (PARTITION BY country, token ORDER BY as_of)
),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY country, token ORDER BY as_of) AS run FROM marked)
SELECT country, token, min(as_of) AS first_date, max(as_of) AS last_date, count(*) AS n_days, min(rank) AS best_rank,
       max(total) AS peak_total, arg_min(as_of, (-total, as_of)) AS peak_date
FROM runs GROUP BY country, token, run
