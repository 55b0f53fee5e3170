SELECT tweet_id, CAST(count(DISTINCT country_id) AS BIGINT) AS n_countries,
       list_sort(list(DISTINCT country_id)) AS countries
FROM tweets WHERE country_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT country_id) >= 2
