WITH d AS (
    SELECT doc_id, country, date, tokens,
           country IS NOT NULL AND country IN (SELECT country_name FROM countries WHERE country_name IS NOT NULL) AS known
    FROM token_counts
),
r AS (
    SELECT doc_id,
           CASE WHEN NOT known THEN 'country'
                WHEN NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) THEN 'date'
                WHEN coalesce(len(tokens), 0) = 0 THEN 'empty'
                WHEN NOT list_bool_and(list_transform(tokens, lambda e: coalesce(e.n >= 2, false))) THEN 'count'
                WHEN NOT list_bool_and(list_transform(tokens, lambda e: coalesce(regexp_full_match(e.token, '\p{L}+')
                         AND e.token = CASE WHEN length(e.token) > 1 AND ends_with(e.token, 'Σ')
                                            THEN left(lower(replace(e.token, 'İ', 'i' || chr(775))), -1) || 'ς'
                                            ELSE lower(replace(e.token, 'İ', 'i' || chr(775))) END, false))) THEN 'token'
                WHEN len(list_distinct(list_transform(tokens, lambda e: e.token))) <> len(tokens) THEN 'repeat'
                WHEN tokens <> list_transform(list_sort(list_transform(tokens, lambda e: struct_pack(a := -e.n, b := e.token))),
                                              lambda x: struct_pack(token := x.b, n := -x.a)) THEN 'order'
           END AS rule
    FROM d
)
SELECT doc_id, rule FROM r WHERE rule IS NOT NULL
