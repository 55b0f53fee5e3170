SELECT country, e.token AS token, CAST(sum(e.n) AS BIGINT) AS total,
       CAST(count(DISTINCT doc_id) AS BIGINT) AS n_docs
FROM (SELECT doc_id, country, unnest(tokens) AS e FROM token_counts WHERE country IS NOT NULL)
GROUP BY ALL
