-- The usable rows of the gazetteer and of its additions.
SELECT is_addition, kind, entity, array_to_string(stems, ' ') AS match_key, len(stems)::INT AS n_tokens
FROM (SELECT *, false AS is_addition FROM gazetteer UNION ALL SELECT *, true FROM gazetteer_additions)
JOIN stemmed_texts ON phrase = text
WHERE kind IN ('person', 'place', 'given_name') AND entity IS NOT NULL AND len(stems) > 0
