SELECT url, fetch_id, title, published_at, text, comment_count
FROM article_records WHERE error IS NULL AND url NOT IN (SELECT url FROM news)
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)
