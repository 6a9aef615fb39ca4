SELECT queue, coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS month,
    count(*) FILTER (NOT is_analyzed) AS pending,
    count(*) FILTER (is_analyzed) AS done,
    count(*) FILTER (is_analyzed IS NULL) AS unflagged,
    min(published_at) FILTER (NOT is_analyzed) AS oldest_pending
FROM (
    SELECT 'news' AS queue, is_analyzed, published_at FROM news
    UNION ALL SELECT kind, s.is_analyzed, published_at FROM mention_sentences s LEFT JOIN news USING (news_id)
) GROUP BY ALL
