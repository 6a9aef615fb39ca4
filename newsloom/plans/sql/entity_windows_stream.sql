SELECT published_at::DATE - age::INT AS window_start, kind, entity, sum(mentions)::BIGINT AS mentions, count(*) AS articles
FROM (SELECT *, unnest(range(7)) AS age FROM entity_articles WHERE published_at IS NOT NULL) GROUP BY ALL
