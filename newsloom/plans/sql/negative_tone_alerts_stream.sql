WITH running AS (
    SELECT kind, entity, published_at::DATE AS day, news_id,
        sum(count(*)) OVER (PARTITION BY kind, entity, day ORDER BY news_id)::BIGINT AS n_negative
    FROM entity_sentence_tone WHERE label = 'negative' AND published_at IS NOT NULL GROUP BY kind, entity, day, news_id
)
SELECT kind, entity, day, min(news_id) AS news_id, min(n_negative) AS n_negative
FROM running WHERE running.n_negative >= 3 GROUP BY ALL
