WITH taken AS (
    SELECT * FROM article_records WHERE error IS NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url ORDER BY fetch_id)
), versions AS (
    SELECT url, news_id, NULL AS fetch_id, title, published_at, text, comment_count, is_analyzed FROM news
    UNION ALL
    SELECT url, news_id, fetch_id, taken.title, taken.published_at, taken.text, taken.comment_count, is_analyzed
    FROM taken LEFT JOIN news USING (url)
), compared AS (
    SELECT *, row_number() OVER in_turn AS turn, text IS DISTINCT FROM lag(text) OVER in_turn AS is_rewrite,
        title IS DISTINCT FROM lag(title) OVER in_turn OR published_at IS DISTINCT FROM lag(published_at) OVER in_turn
            OR comment_count IS DISTINCT FROM lag(comment_count) OVER in_turn AS differs
    FROM versions WINDOW in_turn AS (PARTITION BY url, news_id ORDER BY fetch_id NULLS FIRST)
)
SELECT url, news_id AS old_news_id, fetch_id, if(turn = 1, 'inserted', 'edited') AS action,
    title, published_at, text, comment_count,
    if(bool_or(is_rewrite) OVER (PARTITION BY url, news_id ORDER BY fetch_id), false, is_analyzed) AS is_analyzed
FROM compared WHERE fetch_id IS NOT NULL AND (is_rewrite OR differs)
