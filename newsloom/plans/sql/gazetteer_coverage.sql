SELECT kind, entity, count(news_id) AS mentions, count(DISTINCT news_id) AS articles,
    min(published_at) AS first_published, max(published_at) AS last_published,
    rank() OVER (PARTITION BY kind ORDER BY count(DISTINCT news_id) DESC)::INT AS rank
FROM (SELECT DISTINCT kind, entity FROM gazetteer_keys WHERE kind != 'given_name')
LEFT JOIN entity_mentions USING (kind, entity) LEFT JOIN news USING (news_id)
GROUP BY kind, entity
