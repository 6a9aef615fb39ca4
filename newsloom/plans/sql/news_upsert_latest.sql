WITH latest AS (
    SELECT * FROM article_records WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT url, news_id AS old_news_id, if(news_id IS NULL, 'inserted', 'updated') AS action,
    latest.title, latest.published_at, latest.text, latest.comment_count,
    if(latest.text IS DISTINCT FROM news.text, false, is_analyzed) AS is_analyzed
FROM latest LEFT JOIN news USING (url)
UNION ALL
SELECT url, news_id, 'kept', title, published_at, text, comment_count, is_analyzed
FROM news WHERE url NOT IN (SELECT url FROM latest)
