SELECT news_id, coalesce(list(word ORDER BY n) FILTER (word IS NOT NULL), []) AS words,
    coalesce(list(word ORDER BY n) FILTER (NOT is_stop), []) AS filtered
FROM news LEFT JOIN document_words ON unit = 'article' AND id = news_id GROUP BY news_id
