SELECT kind, entity, match_key, n_tokens, count(*) AS n_rows, count(*) OVER (PARTITION BY match_key) > 1 AS ambiguous
FROM dictionary_rows WHERE NOT is_addition GROUP BY kind, entity, match_key, n_tokens
