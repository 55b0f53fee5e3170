WITH ok AS (
    SELECT page_id, query_country, fetched_at, body FROM search_pages WHERE json_valid(body)
),
ids AS (
    SELECT query_country AS country, CAST(max(CAST(id AS DECIMAL(25, 0))) AS VARCHAR) AS since_id
    FROM (SELECT query_country, unnest(json_extract_string(body, '$.data[*].id')) AS id FROM ok)
    WHERE regexp_full_match(id, '[0-9]{1,25}') GROUP BY ALL
),
latest AS (
    SELECT query_country AS country, json_extract_string(body, '$.meta.next_token') AS next_token FROM ok
    QUALIFY row_number() OVER (PARTITION BY query_country ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT DISTINCT c.country_name AS country, c.country_name || ' has:hashtags -is:retweet lang:en' AS query, since_id, next_token
FROM countries c LEFT JOIN ids ON ids.country = c.country_name LEFT JOIN latest ON latest.country = c.country_name
