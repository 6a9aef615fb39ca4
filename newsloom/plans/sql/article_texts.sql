SELECT fetch_id, title, text FROM article_fields
