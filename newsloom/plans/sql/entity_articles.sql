SELECT kind, entity, news_id, published_at, comment_count, count(*) AS mentions
FROM entity_mentions JOIN news USING (news_id) GROUP BY ALL
