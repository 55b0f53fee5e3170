SELECT doc_id, country, date, tokens, inserted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY inserted_at DESC, doc_id DESC) AS r
    FROM token_counts WHERE country IS NOT NULL
) WHERE r = 1
