SELECT id AS news_id, word AS term, count(*) AS tf FROM document_words WHERE unit = 'article' AND NOT is_stop GROUP BY ALL
