WITH recent AS (
    SELECT * FROM token_counts
    WHERE country IS NOT NULL
      AND date IN (strftime((SELECT max(try_strptime(date, '%Y-%m-%d'))::DATE FROM token_counts WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) - 0, '%Y-%m-%d'), strftime((SELECT max(try_strptime(date, '%Y-%m-%d'))::DATE FROM token_counts WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) - 0 - 1, '%Y-%m-%d'))
),
totals AS (
    SELECT country, e.token AS token, CAST(sum(e.n) AS BIGINT) AS total
    FROM (SELECT country, unnest(tokens) AS e FROM recent) GROUP BY ALL
),
ranked AS (
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY total DESC, token) AS INTEGER) AS rank,
           token, total FROM totals
),
before_recent AS (
    SELECT * FROM token_counts
    WHERE country IS NOT NULL
      AND date IN (strftime((SELECT max(try_strptime(date, '%Y-%m-%d'))::DATE FROM token_counts WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) - 1, '%Y-%m-%d'), strftime((SELECT max(try_strptime(date, '%Y-%m-%d'))::DATE FROM token_counts WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) - 2, '%Y-%m-%d'))
),
before_totals AS (
    SELECT country, e.token AS token, sum(e.n) AS total
    FROM (SELECT country, unnest(tokens) AS e FROM before_recent) GROUP BY ALL
),
before_ranked AS (
    SELECT country, token, row_number() OVER (PARTITION BY country ORDER BY total DESC, token) AS rank
    FROM before_totals
),
t AS (SELECT country, token, rank FROM ranked WHERE rank <= 10),
b AS (SELECT country, token, rank FROM before_ranked WHERE rank <= 10)
SELECT coalesce(t.country, b.country) AS country, coalesce(t.token, b.token) AS token,
       CAST(t.rank AS INTEGER) AS rank_today, CAST(b.rank AS INTEGER) AS rank_before,
       CASE WHEN b.rank IS NULL THEN 'new' WHEN t.rank IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM t FULL OUTER JOIN b ON t.country = b.country AND t.token = b.token
