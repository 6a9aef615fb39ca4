SELECT fetch_id, url, fetched_at, title, published_at, text, comment_count, CASE
    WHEN NOT has_html THEN 'no_html'
    WHEN title IS NULL THEN 'no_title'
    WHEN published_at IS NULL THEN 'bad_date'
    WHEN comment_count IS NULL THEN 'bad_comments'
END AS error
FROM article_fields JOIN article_dates USING (fetch_id) JOIN article_comments USING (fetch_id)
