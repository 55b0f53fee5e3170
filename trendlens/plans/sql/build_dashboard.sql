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
lists AS (
    SELECT country, '{' || string_agg(token, ', ' ORDER BY rank) || '}' AS tokens
    FROM ranked WHERE rank <= 10 GROUP BY country
)
SELECT l.country AS Country, CAST(c.latitude AS DOUBLE) AS Latitude,
       CAST(c.longitude AS DOUBLE) AS Longitude, l.tokens AS Tokens
FROM lists l JOIN countries c ON c.country_name = l.country
