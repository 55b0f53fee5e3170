SELECT c.country_name AS country,
       CAST((SELECT count(*) FROM search_pages p WHERE p.query_country = c.country_name) AS BIGINT) AS n_pages,
       CAST((SELECT count(*) FROM tweets t WHERE t.country_id = c.country_name) AS BIGINT) AS n_tweet_rows,
       (SELECT max(tweet_date) FROM tweets t WHERE t.country_id = c.country_name) AS last_tweet_date,
       CAST((SELECT count(*) FROM token_counts d WHERE d.country = c.country_name) AS BIGINT) AS n_docs,
       (SELECT max(try_strptime(d.date, '%Y-%m-%d'))::DATE FROM token_counts d
         WHERE d.country = c.country_name AND regexp_full_match(d.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS last_doc_date
FROM countries c
