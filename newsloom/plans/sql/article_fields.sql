-- The raw texts of the four parts of each fetched article page.
SELECT fetch_id, url, fetched_at, has_html,
    arg_min(text, n) FILTER (tag = 'h1' AND 'title' IN classes) AS title,
    coalesce(string_agg(text, '' ORDER BY n) FILTER (tag = 'p' AND 'body' IN classes), '') AS text,
    arg_min(text, n) FILTER (tag = 'time' AND 'date' IN classes) AS date_text,
    arg_min(text, n) FILTER (tag = 'span' AND 'comments' IN classes) AS counter_text
FROM (SELECT DISTINCT fetch_id, url, fetched_at, html IS NOT NULL AS has_html FROM article_pages)
LEFT JOIN page_elements ON source = 'article' AND page = fetch_id
GROUP BY ALL
