SELECT news_id, n_words, len(known)::INT AS n_known,
    [coalesce(list_sum([v[axis]::DOUBLE FOR v IN known]) / n_words, 0) FOR axis IN range(1, 17)] AS vector
FROM (
    SELECT news_id, count(word)::INT AS n_words, coalesce(list(vector) FILTER (vector IS NOT NULL), []) AS known
    FROM news LEFT JOIN document_words ON unit = 'article' AND id = news_id LEFT JOIN imported_vectors USING (word)
    GROUP BY news_id
)
