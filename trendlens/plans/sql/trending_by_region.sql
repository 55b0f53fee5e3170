WITH days AS (
    SELECT max(try_strptime(date, '%Y-%m-%d'))::DATE AS as_of FROM token_counts
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
words AS (
    SELECT r.region, unnest(t.tokens) AS e
    FROM token_counts t JOIN country_regions r ON r.country_name = t.country, days
    WHERE r.region IS NOT NULL
      AND t.date IN (strftime(as_of, '%Y-%m-%d'), strftime(as_of - 1, '%Y-%m-%d'))
),
totals AS (
    SELECT region, e.token AS token, CAST(sum(e.n) AS BIGINT) AS total
    FROM words WHERE e.token IS NOT NULL AND e.n IS NOT NULL GROUP BY ALL
)
SELECT region, rank, token, total FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total DESC, token) AS INTEGER) AS rank FROM totals
) WHERE rank <= 10
