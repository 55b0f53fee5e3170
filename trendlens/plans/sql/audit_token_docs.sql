WITH pieces AS (
    SELECT country_id, tweet_date, unnest(string_split(tweet, ' ')) AS piece
    FROM tweets WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL
),
words AS (
    SELECT country_id AS country, tweet_date AS date,
           -- Unicode lower case: dotted capital I keeps its dot, a word-final capital sigma is final
           CASE WHEN length(piece) > 1 AND ends_with(piece, 'Σ')
                THEN left(lower(replace(piece, 'İ', 'i' || chr(775))), -1) || 'ς'
                ELSE lower(replace(piece, 'İ', 'i' || chr(775))) END AS token
    FROM pieces
    WHERE regexp_full_match(piece, '\p{L}+') AND piece <> country_id
      AND lower(piece) NOT IN (SELECT word FROM stop_words)
),
daily AS (
    SELECT country, date, token, count(*) AS n FROM words GROUP BY ALL HAVING count(*) >= 2
),
docs AS (
    SELECT doc_id, country, try_strptime(date, '%Y-%m-%d')::DATE AS date, tokens FROM token_counts
    WHERE country IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
stored AS (
    SELECT country, date, e.token AS token, sum(e.n) AS n
    FROM (SELECT country, date, unnest(tokens) AS e FROM docs)
    WHERE e.token IS NOT NULL AND e.n IS NOT NULL GROUP BY ALL
),
words_of_days AS (
    SELECT coalesce(t.country, s.country) AS country, coalesce(t.date, s.date) AS date,
           coalesce(t.n, 0) AS true_n, coalesce(s.n, 0) AS stored_n
    FROM daily t FULL JOIN stored s ON s.country = t.country AND s.date = t.date AND s.token = t.token
),
days AS (SELECT country, date FROM words_of_days UNION SELECT country, date FROM docs),
totals AS (
    SELECT country, date, count(*) FILTER (true_n > 0) AS n_words, count(*) FILTER (true_n <> stored_n) AS n_wrong,
           CAST(sum(true_n) AS BIGINT) AS true_total, CAST(sum(stored_n) AS BIGINT) AS stored_total
    FROM words_of_days GROUP BY ALL
),
counts AS (SELECT country, date, count(*) AS n_docs FROM docs GROUP BY ALL),
found AS (
    SELECT country, date, coalesce(n_docs, 0) AS n_docs, coalesce(n_words, 0) AS n_words, coalesce(n_wrong, 0) AS n_wrong,
           coalesce(true_total, 0) AS true_total, coalesce(stored_total, 0) AS stored_total
    FROM days LEFT JOIN totals USING (country, date) LEFT JOIN counts USING (country, date)
)
SELECT country, strftime(date, '%Y-%m-%d') AS date, n_docs, n_words, n_wrong, true_total, stored_total,
       CASE WHEN n_docs = 0 THEN 'missing' WHEN n_words = 0 THEN 'unfounded'
            WHEN n_wrong = 0 THEN 'equal' ELSE 'different' END AS status
FROM found
